"""Data quality checks for the Gold star schema. Checks return violations instead of raising."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnull,
    lit,
    when,
)

from tickloom.functions.columns import all_not_null
from tickloom.functions.market import JUMP_THRESHOLD_PCT
from tickloom.operators.joins import lookup_join
from tickloom.operators.star import ASSETS, FACT, FACT_KEYS, MINUTES, STAGING
from tickloom.session import checkpoint_df

UNIQUE = "unique"
NOT_NULL = "not_null"
RELATIONSHIPS = "relationships"
PRICE_JUMP = "price_jump"

CHECK_KEY = ("check_name", "table_name", "column_name")
ROW_KEYS = {
    STAGING: "price_tick_id",
    ASSETS: "ativo_id",
    MINUTES: "tempo_id",
    FACT: "price_tick_id",
}

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class DataQualityCheck:
    """A check on one column. ``parent`` is the table it references by the same column name."""

    table: str
    column: str
    name: str
    parent: str | None = None

    def __post_init__(self):
        if self.name not in (UNIQUE, NOT_NULL, RELATIONSHIPS, PRICE_JUMP):
            raise ValueError(f"unknown check {self.name!r}")
        if (self.name == RELATIONSHIPS) != (self.parent is not None):
            raise ValueError(
                f"{RELATIONSHIPS} checks, and no others, name a parent table"
            )

    @property
    def severity(self) -> str:
        """A price jump may be a real market event, so it is a signal rather than an error."""
        return "signal" if self.name == PRICE_JUMP else "error"


CHECK_SUITE = (
    DataQualityCheck(STAGING, "price_tick_id", UNIQUE),
    DataQualityCheck(STAGING, "price_tick_id", NOT_NULL),
    DataQualityCheck(STAGING, "symbol", NOT_NULL),
    DataQualityCheck(STAGING, "window_start", NOT_NULL),
    DataQualityCheck(STAGING, "avg_price", NOT_NULL),
    DataQualityCheck(ASSETS, "ativo_id", UNIQUE),
    DataQualityCheck(ASSETS, "ativo_id", NOT_NULL),
    DataQualityCheck(ASSETS, "symbol", UNIQUE),
    DataQualityCheck(ASSETS, "symbol", NOT_NULL),
    DataQualityCheck(MINUTES, "tempo_id", UNIQUE),
    DataQualityCheck(MINUTES, "tempo_id", NOT_NULL),
    DataQualityCheck(FACT, "price_tick_id", UNIQUE),
    DataQualityCheck(FACT, "price_tick_id", NOT_NULL),
    DataQualityCheck(FACT, "ativo_id", NOT_NULL),
    DataQualityCheck(FACT, "ativo_id", RELATIONSHIPS, parent=ASSETS),
    DataQualityCheck(FACT, "tempo_id", NOT_NULL),
    DataQualityCheck(FACT, "tempo_id", RELATIONSHIPS, parent=MINUTES),
    DataQualityCheck(FACT, "avg_price", NOT_NULL),
    DataQualityCheck(FACT, "price_range_pct", PRICE_JUMP),
)


def repeated_values(df: DataFrame, column: str) -> DataFrame:
    """Return the duplicated non-null values of ``column`` with their ``occurrences``."""
    grouped = df.filter(col(column).isNotNull()).groupBy(column)
    return grouped.agg(count("*").alias("occurrences")).filter(col("occurrences") > 1)


def find_orphan_rows(df: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """Return rows whose non-null ``column`` has no match in the same column of ``parent``."""
    parent_keys = checkpoint_df(parent.select(column))
    return lookup_join(
        df.filter(col(column).isNotNull()), parent_keys, [column], "anti"
    )


def find_price_jumps(
    fact: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Return fact rows whose intra-bar price range is strictly above the threshold."""
    jumps = fact.filter(col("price_range_pct") > threshold_pct)
    return jumps.select(*FACT_KEYS, "price_range_pct")


def find_unique_violations(
    tables: Tables, checks: Sequence[DataQualityCheck] = CHECK_SUITE
) -> DataFrame:
    """Return the duplicated values of every column with a uniqueness check."""
    return _union(
        repeated_values(tables[check.table], check.column).select(
            lit(check.table).alias("table_name"),
            lit(check.column).alias("column_name"),
            col(check.column).cast("string").alias("key_value"),
            "occurrences",
        )
        for check in checks
        if check.name == UNIQUE
    )


def find_null_violations(
    tables: Tables, checks: Sequence[DataQualityCheck] = CHECK_SUITE
) -> DataFrame:
    """Return one row per null in a required column, scanning each table once."""
    required_columns = defaultdict(list)
    for check in checks:
        if check.name == NOT_NULL:
            required_columns[check.table].append(check.column)

    def find_table_violations(table: str, columns: list[str]) -> DataFrame:
        null_columns = array_compact(
            array(*[when(isnull(name), name) for name in columns])
        )
        return (
            tables[table]
            .filter(~all_not_null(*columns))
            .select(
                lit(table).alias("table_name"),
                explode(null_columns).alias("column_name"),
                col(ROW_KEYS[table]).alias("row_key"),
            )
        )

    return _union(
        find_table_violations(table, columns)
        for table, columns in required_columns.items()
    )


def find_relationship_violations(
    tables: Tables, checks: Sequence[DataQualityCheck] = CHECK_SUITE
) -> DataFrame:
    """Return one violation per row and foreign key with no match in the parent table."""
    return _union(
        find_orphan_rows(
            tables[check.table], check.column, tables[check.parent]
        ).select(
            lit(check.column).alias("column_name"),
            col(check.column).alias("missing_key"),
            ROW_KEYS[check.table],
        )
        for check in checks
        if check.name == RELATIONSHIPS
    )


def count_failures(
    tables: Tables,
    checks: Sequence[DataQualityCheck] = CHECK_SUITE,
    threshold_pct: float = JUMP_THRESHOLD_PCT,
) -> DataFrame:
    """Count the ``failures`` of every check, including checks that pass.

    The whole suite takes one scan of each table and one shuffle: rows are unpivoted into one input
    value per check, and those values are then counted per check.
    """
    value_counts = (
        _union(_iter_check_inputs(tables, checks, threshold_pct))
        .filter(col("value").isNotNull())
        .groupBy("check", "value")
        .agg(
            count_if(~col("is_parent")).alias("rows"),
            F.max("is_parent").alias("has_parent"),
        )
    )
    check_counts = value_counts.groupBy("check").agg(
        count_if(col("rows") > 1).alias("repeated_values"),
        F.sum(when(~col("has_parent"), col("rows"))).alias("failing_rows"),
    )
    is_unique_check = col("check_name") == UNIQUE
    failures = when(is_unique_check, col("repeated_values")).otherwise(
        col("failing_rows")
    )
    metadata = _build_check_metadata(check_counts.sparkSession, checks)
    return metadata.join(check_counts, "check", "left").select(
        *metadata.drop("check").columns, coalesce(failures, lit(0)).alias("failures")
    )


def _iter_check_inputs(
    tables: Tables, checks: Sequence[DataQualityCheck], threshold_pct: float
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``check`` index and ``value``; ``is_parent`` flags parent table rows."""
    inputs_by_table = defaultdict(list)
    for index, check in enumerate(checks):
        value = _check_input_value(check, threshold_pct).alias(str(index))
        inputs_by_table[check.table, False].append(value)
        if check.parent is not None:
            inputs_by_table[check.parent, True].append(value)
    for (table, is_parent), values in inputs_by_table.items():
        unpivoted = tables[table].select(values).unpivot([], None, "check", "value")
        yield unpivoted.select(
            col("check").cast("int"), "value", lit(is_parent).alias("is_parent")
        )


def _check_input_value(check: DataQualityCheck, threshold_pct: float) -> Column:
    """Return the key as a string or, for row-level checks, a marker set only on failing rows."""
    value = col(check.column)
    if check.name == NOT_NULL:
        return when(value.isNull(), "fails")
    if check.name == PRICE_JUMP:
        return when(value > threshold_pct, "fails")
    return value.cast("string")


def _build_check_metadata(
    spark: SparkSession, checks: Sequence[DataQualityCheck]
) -> DataFrame:
    rows = [
        {
            "check": index,
            "table_name": check.table,
            "column_name": check.column,
            "check_name": check.name,
            "severity": check.severity,
        }
        for index, check in enumerate(checks)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def _union(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
