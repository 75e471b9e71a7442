"""Helpers for passing input columns through operators and applying Arrow transforms to columns."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    struct,
    xxhash64,
)

from tickloom.llm.arrays import chunk_by_size

# Approximate bytes of text per chunk, chosen so that working arrays fit in the CPU cache.
CHUNK_SIZE = 1 << 19

# Replaces null ids when documents are sorted or joined.
NULL_ID_SENTINEL = 2**63 - 1

# Added to each row's length so that empty rows also count toward the chunk size.
_ROW_OVERHEAD = 64

ArrowTransform = Callable[[pa.Array], pa.Array]


def iter_chunk_slices(
    values: pa.Array, chunk_size: int = CHUNK_SIZE
) -> Iterator[slice]:
    """Split a string, binary or list array into slices of about ``chunk_size`` bytes or items."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return chunk_by_size(
        length_fn(values).fill_null(0).to_numpy() + _ROW_OVERHEAD, chunk_size
    )


def apply_in_chunks(
    column: Column | str,
    transform_factory: Callable[[], ArrowTransform],
    result_type: str,
    chunk_size: int = CHUNK_SIZE,
) -> Column:
    """Apply an Arrow transform to a column in chunks, without splitting individual values.

    Each task calls ``transform_factory`` once. Spark broadcasts its closure, so anything it
    captures must be bounded in size.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = transform_factory()
        for batch in batches:
            for chunk in iter_chunk_slices(batch, chunk_size):
                yield transform(batch[chunk])
            # Workers are reused across tasks and would otherwise retain their peak memory.
            pa.default_memory_pool().release_unused()

    return arrow_udf(apply, result_type)(column)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns with the same names.

    The struct passes through a generator so that a downstream filter does not recompute it.
    """
    field_names = df.select(struct_col).schema[0].dataType.names
    return df.select(
        *map(_quote_identifier, _exclude_names(df.columns, field_names)),
        inline(array(struct_col))
    )


def pack_rows(df: DataFrame, **keys: Column) -> DataFrame:
    """Pack all columns into a ``row`` struct alongside ``keys`` to avoid name clashes in joins."""
    return df.select(
        struct("*").alias("row"), *(key.alias(name) for name, key in keys.items())
    )


def unpack_rows(df: DataFrame, **new_columns: Column) -> DataFrame:
    """Unpack the ``row`` struct; ``new_columns`` replace same-named columns or are appended."""
    packed_names = df.schema["row"].dataType.names
    columns = {name.lower(): col("row")[name].alias(name) for name in packed_names}
    columns |= {name: column.alias(name) for name, column in new_columns.items()}
    return df.select(*columns.values())


def document_key() -> dict[str, Column]:
    """Return a (``doc``, ``version``) key that identifies documents despite null or duplicate ids."""
    return {
        "doc": coalesce(col("doc_id").cast("long"), lit(NULL_ID_SENTINEL)),
        "version": xxhash64("text"),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def _exclude_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    excluded = {name.lower() for name in excluded}
    return [name for name in names if name.lower() not in excluded]


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
