"""Register Silver and Gold tables in the catalog so other sessions can query them by name."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tickloom.functions.keys import BAR_KEY_SQL
from tickloom.operators.bars import MEASURES
from tickloom.operators.star import STAGING, Star
from tickloom.sources.gold import Gold
from tickloom.sources.merge import finish_interrupted_merge
from tickloom.sources.silver import Silver
from tickloom.sources.table import ParquetTable

DEVELOPMENT, PRODUCTION = "dev", "prod"


@dataclass(frozen=True)
class CatalogSchemas:
    """Catalog schema names for Silver and for each Gold target."""

    silver: str = "silver"
    gold: Mapping[str, str] = field(
        default_factory=lambda: {DEVELOPMENT: "gold_dev", PRODUCTION: "gold"}
    )


def deploy(
    spark: SparkSession,
    silver_location: str,
    gold_root: str,
    schemas: CatalogSchemas = CatalogSchemas(),
    target: str = DEVELOPMENT,
) -> Gold:
    """Publish Silver, then build and publish the target's star schema in ``gold_root/<target>``.

    The staging view always reflects the published Silver table. A target's tables are snapshots
    that change only when it is redeployed, regardless of changes to Silver or the other target.
    """
    schema = _quote_identifier(schemas.gold[target])
    silver_table_name = publish_silver(spark, silver_location, schemas.silver)
    gold = Gold(spark, f"{gold_root}/{target}", dataset=schemas.gold[target])
    gold.replace_star(Star.of(spark.table(silver_table_name)))
    for table in (gold.assets, gold.minutes, gold.fact):
        _register_external_table(table, schema)
    columns = ", ".join(["symbol", "window_start", "window_end", *MEASURES])
    spark.sql(
        f"CREATE OR REPLACE VIEW {schema}.{STAGING} AS "
        f"SELECT {BAR_KEY_SQL} AS price_tick_id, {columns} FROM {silver_table_name}"
    )
    return gold


def publish_silver(spark: SparkSession, location: str, schema: str) -> str:
    """Register the Silver table at ``location``, or sync its new partitions and columns."""
    table = Silver(spark, location).table
    if not table.exists():
        raise FileNotFoundError(f"there is no Silver table at {table.path}")
    finish_interrupted_merge(table)
    return _register_external_table(table, _quote_identifier(schema))


def _register_external_table(table: ParquetTable, schema: str) -> str:
    """Register an external table. The schema has its own path, so dropping it deletes no data."""
    spark = table.spark
    qualified_name = f"{schema}.{table.name}"
    schema_location = _quote_literal(f"{table.location}/_schema")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {schema_location}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {qualified_name} ({table.current_schema()}) USING parquet "
        f"PARTITIONED BY ({', '.join(table.partition_by)}) LOCATION {_quote_literal(table.path)} "
        f"TBLPROPERTIES (folder = {_quote_literal(table.path)})"
    )
    if (
        spark.sql(f"SHOW TBLPROPERTIES {qualified_name} (folder)").first().value
        != table.path
    ):
        raise ValueError(
            f"{qualified_name} already names another table than {table.path}"
        )
    catalog_cols = spark.table(qualified_name).columns
    if new_fields := [
        column for column in table.read([]).schema if column.name not in catalog_cols
    ]:
        spark.sql(
            f"ALTER TABLE {qualified_name} ADD COLUMNS ({StructType(new_fields).toDDL()})"
        )
    spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
    return qualified_name


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
