"""A directory-backed Parquet table with a declared schema and append and overwrite operations."""

import secrets
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, ifnull, lit
from pyspark.sql.types import StructType

from tickloom.operators.joins import null_safe_anti_join
from tickloom.session import run_together
from tickloom.sources import files

# The directory name Spark uses for a null partition value.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"
# The Hadoop setting that determines the temporary directory for a job's uncommitted files.
_JOB_ATTEMPT = "mapreduce.job.application.attempt.id"


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as an empty relation."""
    row = lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).limit(0).select(row).select("row.*")


def configure_append(writer: DataFrameWriter) -> DataFrameWriter:
    """Configure ``writer`` to append and to commit only its own files.

    By default all jobs share one temporary directory, so files left by a failed job would be
    committed along with the next job's, producing duplicate rows.
    """
    return writer.mode("append").option(_JOB_ATTEMPT, secrets.randbelow(2**31))


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table stored at ``location/name``. Concurrent writers are not supported.

    Nothing else in ``location`` is ever written to. Partitioned writes are rebalanced to produce
    well-sized files; pass ``clustered=True`` to skip the shuffle when each task already holds only
    a few partitions.

    Attributes:
        schema: The declared schema as DDL, including partition columns.
        partition_by: The partition columns. A partition is identified by its path relative to the
            table, such as ``feed=binance/bar_date=2026-02-12``.
    """

    spark: SparkSession
    location: str
    name: str
    schema: str
    partition_by: Sequence[str] = ()

    @property
    def path(self) -> str:
        return f"{self.location}/{self.name}"

    def exists(self, partition: str = "") -> bool:
        """Return whether the table, or the given partition, exists."""
        return files.exists(self.spark, f"{self.path}/{partition}")

    def entries(self) -> list[str]:
        """List the data files and top-level partitions in the table directory."""
        return [
            name
            for name in files.list_dir(self.spark, self.path)
            if not name.startswith("_")
        ]

    def partitions(self) -> list[str]:
        """List the existing partitions using only the directory structure."""
        pattern = "/".join(f"{name}=*" for name in self.partition_by)
        return files.glob_paths(self.spark, self.path, pattern)

    def holds_rows(self) -> bool:
        """Return whether any file contains a row, regardless of schema or partition layout."""
        reader = self.spark.read.option("recursiveFileLookup", True).schema(
            "_any_row int"
        )
        return bool(self.entries()) and not reader.parquet(self.path).isEmpty()

    def read(self, partitions: Sequence[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given ``partitions`` without listing the others.

        A missing table or partition reads as empty. Columns added after a row was written are null.
        """
        schema = self.current_schema()
        empty = empty_df(self.spark, schema)
        subdirs = [""] if partitions is None else partitions
        paths = [f"{self.path}/{subdir}" for subdir in subdirs if self.exists(subdir)]
        if not paths:
            return empty
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(empty.columns)

    def partition_name(self) -> Column:
        """Return each row's partition path. Assumes the partition values need no escaping."""
        if not self.partition_by:
            raise ValueError(f"table {self.name} has no partitions")
        parts = [
            concat(lit(f"{name}="), ifnull(col(name).cast("string"), lit(NULL_FOLDER)))
            for name in self.partition_by
        ]
        return concat_ws("/", *parts)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partitions in ``df``, collecting one short name per partition."""
        return sorted(
            row[0] for row in df.select(self.partition_name()).distinct().collect()
        )

    def current_schema(self) -> str:
        """Return the declared schema plus any added columns, without opening data files."""
        filenames = files.list_dir(self.spark, self._additions)
        added_ddl = [
            files.read_text(self.spark, f"{self._additions}/{name}")
            for name in filenames
        ]
        return ", ".join([self.schema, *added_ddl])

    def add_columns(self, df: DataFrame) -> None:
        """Add new columns in ``df`` to the table schema. Existing columns cannot change type."""
        column_types = {
            name.lower(): sql_type for name, sql_type in self.read([]).dtypes
        }
        for name, sql_type in df.dtypes:
            if (stored_type := column_types.get(name.lower(), sql_type)) != sql_type:
                raise ValueError(
                    f"{self.name}.{name} has type {stored_type}, not {sql_type}"
                )
        added = StructType(
            [field for field in df.schema if field.name.lower() not in column_types]
        )
        if added.fields:
            version = len(files.list_dir(self.spark, self._additions))
            path = f"{self._additions}/{version:06d}"
            files.publish_text(self.spark, path, added.toNullable().toDDL())

    def append(self, df: DataFrame) -> None:
        configure_append(_partitioned_writer(df, self.partition_by)).parquet(self.path)

    def append_missing(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append only rows whose key is not already in the table, so reruns are idempotent."""
        self.append(null_safe_anti_join(df, self.read(), keys))

    def replace(self, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the entire table with ``df``, resetting it to its declared schema."""
        _overwrite(
            _partitioned_writer(df, self.partition_by, clustered), self.path, "static"
        )

    def replace_partitions(
        self,
        df: DataFrame,
        partitions_to_clear: Sequence[str] = (),
        clustered: bool = False,
    ) -> None:
        """Overwrite the partitions present in ``df`` and truncate ``partitions_to_clear``."""
        _overwrite(
            _partitioned_writer(df, self.partition_by, clustered), self.path, "dynamic"
        )
        empty = df.drop(*self.partition_by).limit(0)
        paths = [f"{self.path}/{partition}" for partition in partitions_to_clear]
        run_together(
            self.spark, [partial(_overwrite, empty.write, p, "static") for p in paths]
        )

    @property
    def _additions(self) -> str:
        return f"{self.path}/_columns"


def _partitioned_writer(
    df: DataFrame, partition_by: Sequence[str], clustered: bool = False
) -> DataFrameWriter:
    if partition_by and not clustered:
        # Coalesce small partitions and split large ones across tasks.
        df = df.hint("rebalance", *partition_by)
    return df.write.partitionBy(*partition_by)


def _overwrite(writer: DataFrameWriter, path: str, mode: str) -> None:
    writer.mode("overwrite").option("partitionOverwriteMode", mode).parquet(path)
