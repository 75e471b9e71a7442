"""Gold layer: the star schema and the tables for its data quality results and diagnostics."""

import hashlib
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.market import JUMP_THRESHOLD_PCT
from tickloom.operators.star import Star
from tickloom.session import run_together
from tickloom.sources import files
from tickloom.sources.inputs import AUDIT_SCHEMA, BAR_SCHEMA
from tickloom.sources.merge import read_committed_rows, finish_interrupted_merge
from tickloom.sources.table import ParquetTable

DEFAULT_DATASET = "gold"

ASSET_SCHEMA = "ativo_id string, symbol string, classe_ativo string"
MINUTE_SCHEMA = (
    "tempo_id string, window_start timestamp, data date, hora bigint, minuto bigint, "
    "dia_semana bigint"
)
FACT_SCHEMA = (
    "price_tick_id string, ativo_id string, tempo_id string, avg_price double, "
    "price_volatility double, min_price double, max_price double, total_volume double, "
    "tick_count bigint, price_range_pct double, source string, bar_date date"
)
FINDING_SCHEMA = (
    "symbol string, window_start timestamp, price_range_pct double, price_volatility double, "
    "context_bars bigint, context_avg_price double, context_volatility double, "
    "context_max_range_pct double, volatility_ratio double, price_shift_pct double, "
    "run_id string, first_context_bars bigint, cleared_by string, bar_date date"
)
NOTIFICATION_SCHEMA = (
    "symbol string, window_start timestamp, status string, verdict string, body string, "
    "bar_date date"
)
EXPLANATION_SCHEMA = (
    "check_name string, table_name string, column_name string, symbol string, "
    "window_start timestamp, verdict string, summary string, report string, notification string, "
    "run_id string"
)
LEDGER_SCHEMA = (
    "run_no int, fact_rows bigint, assets bigint, minutes bigint, failed_checks bigint, "
    "anomalies bigint, new_reports bigint"
)


class Gold:
    """The tables of one Gold deployment under ``location``.

    ``dataset`` identifies the deployment in the audit table. Bars whose price range exceeds
    ``threshold_pct`` are flagged as price jumps.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        dataset: str = DEFAULT_DATASET,
        threshold_pct: float = JUMP_THRESHOLD_PCT,
    ):
        self.spark = spark
        self.location = location
        self.dataset = dataset
        self.threshold_pct = threshold_pct
        table = partial(ParquetTable, spark, location)
        self.assets = table("dim_ativo", ASSET_SCHEMA, ["classe_ativo"])
        self.minutes = table("dim_tempo", MINUTE_SCHEMA, ["dia_semana"])
        self.fact = table("fct_price_ticks", FACT_SCHEMA, ["bar_date"])
        self.rejected = table(
            "rejected_bars", f"{BAR_SCHEMA}, load_id string", ["load_id"]
        )
        self.audit = table("check_results", AUDIT_SCHEMA, ["run_id"])
        self.reports = table("reports", FINDING_SCHEMA, ["bar_date"])
        self.notifications = table("notifications", NOTIFICATION_SCHEMA, ["bar_date"])
        self.explanations = table("explanations", EXPLANATION_SCHEMA, ["run_id"])
        self.ledger = table("runs", LEDGER_SCHEMA, ["run_no"])
        self.cycles = table("cycles", "cycle_at timestamp, run_id string", ["run_id"])

    def replace_star(self, star: Star) -> None:
        """Overwrite the fact and both dimension tables. A failed write leaves its table unchanged.

        The fact table needs no shuffle because, like Silver, it is partitioned by date.
        """
        writes = (
            (self.fact, star.fact),
            (self.assets, star.assets),
            (self.minutes, star.minutes),
        )
        run_together(
            self.spark,
            [partial(_overwrite_all_partitions, *write_args) for write_args in writes],
        )

    def star(self) -> Star:
        """Read the fact and dimension tables of the star schema."""
        return Star(
            read_committed_rows(self.fact), self.assets.read(), self.minutes.read()
        )

    def note_checked(self, run_id: str) -> None:
        """Write a marker recording that a run checked the current version of the star schema."""
        files.touch(self.spark, self._check_marker(run_id))

    def was_checked_by(self, run_id: str) -> bool:
        """Return whether a run has checked the star schema since the last fact table write."""
        return files.exists(self.spark, self._check_marker(run_id))

    def check_results(self, run_id: str) -> DataFrame:
        """Return the audit rows for a run."""
        audit_df = self.audit.read()
        return audit_df.filter(audit_df.run_id == run_id)

    def _check_marker(self, run_id: str) -> str:
        file_names = sorted(
            path.rpartition("/")[2] for path in self.fact.read().inputFiles()
        )
        version = hashlib.sha256("/".join(file_names).encode()).hexdigest()
        return f"{self.audit.path}/_stars/{quote(run_id, safe='')}.{version}"


def _overwrite_all_partitions(table: ParquetTable, rows: DataFrame) -> None:
    """Overwrite all partitions. The old ones stay readable until the new ones are complete."""
    finish_interrupted_merge(table)
    existing_partitions = table.partitions()
    if existing_partitions:
        stale_partitions = sorted(
            set(existing_partitions) - set(table.partitions_of(rows))
        )
        table.replace_partitions(rows, stale_partitions, clustered=True)
    else:
        table.replace(rows, clustered=True)
