from datetime import datetime

import pytest
from pyspark.sql.functions import lit, unix_millis

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import (
    DAY_MINUTES,
    at,
    bar,
    make_bars_df,
    make_df,
    to_iso_string,
    to_epoch_millis,
    trade_record,
)
from tests.stops import stopped_at
from tickloom.feeds import QUOTES, TRADES
from tickloom.operators.records import with_ingest_hour
from tickloom.plans.silver import merge_daily_batches, bronze_to_silver
from tickloom.plans.warehouse import sync_warehouse
from tickloom.sources import files, table
from tickloom.sources.bronze import Bronze
from tickloom.sources.silver import Silver
from tickloom.sources.table import ParquetTable

OTHER_SOURCE_BARS = [
    bar("Q", 0, source="alphavantage"),
    *[bar("X", None, source=None)] * 2,
]


@pytest.fixture
def silver(spark, lake) -> Silver:
    silver = Silver(spark, f"{lake}/silver")
    silver.load(
        make_bars_df(spark, bar("OLD", 0), bar("OLD", DAY_MINUTES), *OTHER_SOURCE_BARS)
    )
    return silver


def symbols(silver: Silver) -> list[str]:
    return [symbol for (symbol,) in to_sorted_tuples(silver.read(), "symbol")]


def test_rebuild_replaces_one_source_and_is_idempotent(spark, lake, silver):
    records_df = with_ingest_hour(
        make_df(spark, "bronze_trades", [trade_record("NEW", 1)])
    )
    Bronze(spark, f"{lake}/bronze").append(TRADES, records_df)
    for _ in range(2):
        bronze_to_silver(spark, "binance", f"{lake}/bronze", silver.location)
        assert symbols(silver) == ["NEW", "Q", "X", "X"]


def test_missing_bronze_path_raises_and_preserves_silver(spark, lake, silver):
    with pytest.raises(FileNotFoundError):
        bronze_to_silver(spark, "binance", f"{lake}/mistyped", silver.location)
    assert len(symbols(silver)) == 5


def test_replace_source_with_empty_batch_deletes_its_bars(spark, silver):
    silver.replace_source(TRADES, make_bars_df(spark))
    assert symbols(silver) == ["Q", "X", "X"]


def test_schema_evolution_keeps_column_missing_from_later_batches(spark, silver):
    silver.replace_source(
        TRADES, make_bars_df(spark, bar("A", 0)).withColumn("notional", lit(5.0))
    )
    assert to_sorted_tuples(silver.read(), "symbol", "notional")[:2] == [
        ("A", 5),
        ("Q", None),
    ]
    silver.replace_source(TRADES, make_bars_df(spark, bar("B", 0)))
    reopened = Silver(spark, silver.location)
    assert to_sorted_tuples(reopened.read(), "symbol", "notional")[:2] == [
        ("B", None),
        ("Q", None),
    ]


def test_invalid_bars_are_rejected_without_data_loss(spark, silver):
    symbols_before = symbols(silver)
    bars_df = make_bars_df(spark, bar("A", 0)).repartition(2)
    with pytest.raises(ValueError, match="avg_price has type double"):
        silver.replace_source(TRADES, bars_df.withColumn("avg_price", lit("1")))
    with pytest.raises(Exception, match="only bars of source alphavantage"):
        silver.replace_source(QUOTES, bars_df)
    assert symbols(silver) == symbols_before


@pytest.mark.parametrize("adaptive", [True, False])
def test_replace_source_write_failure_preserves_existing_bars(
    spark, lake, silver, adaptive
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", adaptive)
    ancient_bar = bar("A", 1, window_end=datetime(1000, 1, 1))
    make_bars_df(session, bar("A", 0), ancient_bar).write.parquet(f"{lake}/batch")
    session.conf.set("spark.sql.parquet.int96RebaseModeInWrite", "EXCEPTION")
    batch_df = session.read.parquet(f"{lake}/batch")
    writer = Silver(session, silver.location)
    with pytest.raises(Exception, match="ANCIENT_DATETIME"):
        writer.replace_source(TRADES, batch_df)
    assert symbols(silver) == ["OLD", "OLD", "Q", "X", "X"]
    writer.replace_source(TRADES, batch_df.filter("window_end > window_start"))
    assert symbols(silver) == ["A", "Q", "X", "X"]


def test_interrupted_replace_source_appears_complete_to_readers(spark, silver):
    with stopped_at(table, "run_together"):
        silver.replace_source(TRADES, make_bars_df(spark, bar("NEW", 0)))
    assert ("OLD",) in to_sorted_tuples(silver.table.read(), "symbol")
    assert symbols(silver) == ["NEW", "Q", "X", "X"]


def test_merge_applies_each_load_once_and_rejects_modified_loads(spark, lake):
    def make_undated_df(trade_id: int):
        record = trade_record("A", trade_id, arrival="unknown")
        return with_ingest_hour(make_df(spark, "bronze_trades", [record]))

    bronze = Bronze(spark, f"{lake}/bronze")
    for load_count in (1, 2):
        bronze.append(TRADES, make_undated_df(load_count))
        for _ in range(load_count):
            silver = merge_daily_batches(bronze.read(TRADES, [None]), "binance", lake)
            assert to_sorted_tuples(silver.read(), "tick_count") == [(load_count,)]
    merge_daily_batches(make_undated_df(3), "binance", lake)
    with pytest.raises(ValueError, match="have changed"):
        merge_daily_batches(make_undated_df(4), "binance", lake)


def test_merge_into_rebuilt_bar_is_rejected(spark, silver):
    records_df = with_ingest_hour(
        make_df(spark, "bronze_trades", [trade_record("OLD", 1, "200")])
    )
    with pytest.raises(Exception, match="cannot be added to a rebuilt bar"):
        merge_daily_batches(records_df, "binance", silver.location)
    assert set(to_sorted_tuples(silver.read(), "avg_price")) == {(100,)}


def test_non_silver_table_is_recreated_only_if_empty(spark, lake):
    empty = Silver(spark, f"{lake}/empty")
    populated = Silver(spark, f"{lake}/filled")
    for silver, row_count in ((empty, 0), (populated, 1)):
        spark.range(row_count).toDF("symbol").write.parquet(silver.table.path)
    bars_df = make_bars_df(spark, bar("A", 0))
    empty.replace_source(TRADES, bars_df)
    assert_same_rows(empty.read(), bars_df)
    with pytest.raises(ValueError, match="not a Silver table"):
        populated.replace_source(TRADES, bars_df)


def test_late_data_updates_bars_exactly_once_after_interruption(spark, lake):
    trades = [
        trade_record("A", 1, "100"),
        trade_record("A", 2, "n/a"),
        trade_record("B", 1, "7"),
        trade_record("A", 3, "106", arrival=to_iso_string(at(DAY_MINUTES))),
        trade_record("A", 4, "112", arrival="unknown"),
    ]
    records_df = with_ingest_hour(make_df(spark, "bronze_trades", trades))
    with stopped_at(files, "touch", lambda _, path: path.endswith("2026-03-03")):
        merge_daily_batches(records_df, "binance", lake)
    for _ in range(2):
        silver = merge_daily_batches(records_df, "binance", lake)
        columns = (
            "symbol",
            "avg_price",
            "price_volatility",
            "tick_count",
            "deliveries",
        )
        assert to_sorted_tuples(silver.read(), *columns) == [
            ("A", 106, 6, 4, 3),
            ("B", 7, None, 1, 1),
        ]


def test_bars_with_extreme_timestamps_are_stored_and_merged(spark, lake):
    times_ms = [-(10**14) // 60_000 * 60_000, 0, 1000 * to_epoch_millis(at())]
    trades = [
        trade_record(
            "A", 1, arrival=to_iso_string(at(day * DAY_MINUTES)), trade_time_ms=time_ms
        )
        for time_ms in times_ms
        for day in range(2)
    ]
    records_df = with_ingest_hour(make_df(spark, "bronze_trades", trades))
    bars_df = merge_daily_batches(records_df, "binance", lake).read()
    stored_rows = to_sorted_tuples(
        bars_df.select(unix_millis("window_start"), "tick_count")
    )
    assert stored_rows == [(time_ms, 2) for time_ms in times_ms]


@pytest.fixture
def layers(spark, lake) -> tuple[Silver, Silver]:
    """Return Silver and a stale warehouse copy that matches it only on the first day."""
    silver = Silver(spark, f"{lake}/silver")
    warehouse = Silver(spark, f"{lake}/warehouse")
    unchanged_bar = bar("same", 0)
    changed_bars = [bar("changed", 60, 2), bar("doubled", 60), bar("new", 60)]
    stale_bars = [
        bar("changed", 60, 1),
        bar("doubled", 60),
        bar("doubled", 60),
        bar(None, None),
    ]
    silver.load(
        make_bars_df(
            spark, unchanged_bar, *changed_bars, bar("moved", 9000, min_price=None)
        )
    )
    warehouse.load(
        make_bars_df(
            spark, unchanged_bar, *stale_bars, bar("moved", 9000, max_price=None)
        )
    )
    return silver, warehouse


def test_sync_reports_actions_and_rewrites_only_changed_partitions(spark, layers):
    silver, warehouse = layers
    unchanged_files = warehouse.table.read(
        ["feed=binance/bar_date=2026-03-02"]
    ).inputFiles()
    actions_df = sync_warehouse(spark, silver.location, warehouse.location)
    assert to_sorted_tuples(
        actions_df, "symbol", "action", "rows_before", "rows_after", "avg_price"
    ) == [
        ("changed", "update", 1, 1, 2),
        ("doubled", "update", 2, 1, 100),
        ("moved", "update", 1, 1, 100),
        ("new", "insert", 0, 1, 100),
        ("same", "update", 1, 1, 100),
        (None, "delete", 1, 0, None),
    ]
    assert_same_rows(warehouse.read(), silver.read())

    synced_files = set(warehouse.read().inputFiles())
    sync_warehouse(spark, silver.location, warehouse.location)
    assert set(unchanged_files) < synced_files == set(warehouse.read().inputFiles())


def test_interrupted_sync_completes_on_rerun(spark, layers):
    silver, warehouse = layers
    with stopped_at(table, "run_together"):
        sync_warehouse(spark, silver.location, warehouse.location)
    assert None in symbols(warehouse)
    sync_warehouse(spark, silver.location, warehouse.location)
    assert_same_rows(warehouse.read(), silver.read())


def test_sync_raises_if_warehouse_still_differs(spark, layers, monkeypatch):
    monkeypatch.setattr(
        ParquetTable, "replace_partitions", lambda *args, **kwargs: None
    )
    with pytest.raises(RuntimeError, match="still differs"):
        sync_warehouse(spark, *(layer.location for layer in layers))


def test_missing_silver_path_raises_and_preserves_warehouse(spark, lake, silver):
    with pytest.raises(FileNotFoundError):
        sync_warehouse(spark, f"{lake}/mistyped", silver.location)
    assert len(symbols(silver)) == 5
