"""Test the properties that jobs need in order to scale far beyond test data volumes."""

import json
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.compare import assert_same_rows, run_sql
from tests.load import measure_max_shuffle_reads
from tests.odd_market import generate_dirty_market_data
from tickloom.operators import diagnosis, history, joins
from tickloom.operators.history import get_price_history
from tickloom.plans.gold import build_gold
from tickloom.queries import (
    bronze,
    gold,
    gold_sql,
    market,
    market_sql,
    monitoring,
    silver,
    streams,
)
from tickloom.sources.inputs import SCHEMAS, table_path

# Simulate skew by duplicating one row per table until its copies far outnumber all other rows.
COPIES = 100_000
HOT_KEY_ROWS = {
    "trade_messages": rows.message(0, 0, rows.trade_frame("HOT", 1)),
    "quote_responses": rows.response(0, 0, rows.quote_body("HOT"), "HOT"),
    "bronze_lines": {
        "file_path": "binance/2026-03-02/23.jsonl",
        "line": json.dumps(rows.trade_record("HOT", 1)),
    },
    "bronze_trades": rows.trade_record("HOT", 1),
    "bronze_quotes": rows.quote_record("HOT"),
    "price_aggregates": rows.bar("HOT", 0, range_pct=50, price_volatility=1),
    "price_lookups": {"symbol": "ASKED", "start_at": rows.at(0), "end_at": rows.at(1)},
    "check_results": rows.outcome("hot", 0, 1),
}
HOT_KEY_QUERIES = [
    bronze.bronze_compaction,
    bronze.dedupe_quotes,
    bronze.dedupe_trades,
    silver.deduped_trade_bars,
    silver.hourly_bar_rollup,
    silver.quote_volume_increments,
    silver.silver_bars,
    gold.anomaly_context,
    gold.check_failure_streaks,
    gold.failed_checks,
    gold.gold_check_suite,
    gold.price_window,
    market.anomaly_incidents,
    market.anomaly_tick_evidence,
    market.correlated_peers,
    market.ewma_volatility,
    market.outlier_clipped_prices,
    market.unusual_bar_scores,
    monitoring.cross_feed_divergence,
    monitoring.feed_outages,
    monitoring.watermark_delay_costs,
    monitoring.poll_rate_audit,
    monitoring.quote_consistency,
    monitoring.trade_id_gaps,
    monitoring.trade_ingest_funnel,
    streams.stream_dedupe,
    streams.stream_dedupe_bounded,
    streams.stream_feed_uptime,
    streams.stream_ingest_trades,
    streams.stream_price_jump_alerts,
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def flooded_dir(spark, data_root, tmp_path) -> str:
    for name in SCHEMAS:
        table = pq.read_table(table_path(str(data_root / "sf0.001"), name))
        if name == "watchlists":
            extra_rows = pa.Table.from_pylist(
                [{"source": "binance", "symbols": "hot"}], table.schema
            )
        else:
            hot_rows = [HOT_KEY_ROWS[name]] * COPIES if name in HOT_KEY_ROWS else []
            hot_rows += [rows.bar("ASKED", 0)] if name == "price_aggregates" else []
            extra_rows = pa.Table.from_pylist(hot_rows, table.schema)
        if table.schema[0].type == pa.int64():
            ids = pa.array(range(-len(extra_rows), 0), pa.int64())
            extra_rows = extra_rows.set_column(0, table.schema[0], ids)
        pq.write_table(
            pa.concat_tables([table, extra_rows]), table_path(str(tmp_path), name)
        )
    return str(tmp_path)


def test_hot_key_does_not_inflate_drift_monitor_shuffle(spark, data_root, flooded_dir):
    baseline_reads, skewed_reads = (
        measure_max_shuffle_reads(
            spark, data_dir, [monitoring.silver_drift_monitor]
        ).total()
        for data_dir in (str(data_root / "sf0.001"), flooded_dir)
    )
    assert 0 < skewed_reads < baseline_reads + COPIES / 100


def test_hot_key_does_not_cause_shuffle_skew(spark, flooded_dir):
    max_shuffle_reads = measure_max_shuffle_reads(spark, flooded_dir, HOT_KEY_QUERIES)
    assert len(max_shuffle_reads) == len(HOT_KEY_QUERIES)
    assert {
        name: count for name, count in max_shuffle_reads.items() if count > COPIES / 20
    } == {}


@pytest.mark.parametrize(
    "query, statement",
    [
        (gold.anomaly_context, gold_sql.ANOMALY_CONTEXT),
        (gold.price_window, gold_sql.PRICE_WINDOW),
        (market.anomaly_tick_evidence, market_sql.ANOMALY_TICK_EVIDENCE),
    ],
    ids=["context", "lookups", "evidence"],
)
def test_joins_match_reference_sql_without_broadcast(
    spark, tmp_path, monkeypatch, query, statement
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 5)
    session = spark.newSession()
    data_dir = rows.write_tables(tmp_path, **generate_dirty_market_data(4))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = query(session, data_dir)
    assert_same_rows(result_df, run_sql(statement, data_dir))
    assert not re.search("Broadcast|Cartesian", get_physical_plan(result_df))


@pytest.mark.parametrize(
    "query, shuffles",
    [(bronze.parse_trades, 0), (gold.fct_price_ticks, 0), (silver.silver_bars, 1)],
)
def test_main_pipeline_avoids_python_udfs_and_shuffles_only_bars(
    spark, data_root, query, shuffles
):
    plan = get_physical_plan(query(spark, str(data_root / "sf0.001")))
    assert plan.count("Exchange") == shuffles
    assert not re.search("Python|Arrow|Pandas", plan)


def test_frame_is_parsed_once_regardless_of_fields_used(spark, data_root):
    plan = get_physical_plan(
        bronze.parse_trades(spark, str(data_root / "sf0.001")).where("trade_id > 0")
    )
    assert (plan.count("regexp_replace("), plan.count("from_json(")) == (1, 1)


def test_scan_prunes_unused_payload_fields(spark, data_root):
    plan = get_physical_plan(bronze.symbol_watchlist(spark, str(data_root / "sf0.001")))
    assert plan.count("ReadSchema: struct<payload:struct<symbol:string>>") == 2


def test_price_history_prunes_date_partitions(spark, data_root, lake):
    star_schema = build_gold(spark, str(data_root / "sf0.001"), lake).star()
    plan = get_physical_plan(
        get_price_history(star_schema, "A", rows.at(0), rows.at(1))
    )
    assert re.search(r"PartitionFilters: \[[^\]]*bar_date#\d+ >= 2026-03-02", plan)


def test_price_lookups_and_anomaly_context_prune_date_partitions(spark, tmp_path, lake):
    bars = [rows.bar("A", 0, range_pct=25), rows.bar("A", 3 * rows.DAY_MINUTES)]
    gold_tables = build_gold(
        spark, rows.write_tables(tmp_path, price_aggregates=bars), lake
    )
    anomalies_df = spark.createDataFrame(
        diagnosis.find_price_jump_minutes(gold_tables.star()).toArrow()
    )
    for out_of_range_file in Path(gold_tables.fact.path).glob(
        "bar_date=2026-03-05/*.parquet"
    ):
        out_of_range_file.write_text("corrupted on purpose")

    lookup = {
        "lookup_id": 1,
        "symbol": "A",
        "start_at": rows.at(-1e7),
        "end_at": rows.at(9),
    }
    lookups_df = rows.make_df(spark, "price_lookups", [lookup])
    assert history.lookup_price_histories(gold_tables.star(), lookups_df).count() == 1
    assert diagnosis.anomaly_context(gold_tables.star(), anomalies_df).count() == 1


def test_poll_audit_scans_responses_once(spark, data_root):
    plan = get_physical_plan(
        monitoring.poll_rate_audit(spark, str(data_root / "sf0.001"))
    )
    assert plan.count("FileScan") == 1
