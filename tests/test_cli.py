import shlex
from pathlib import Path

import pytest

from tests.compare import to_sorted_tuples
from tests.rows import bar, message, quote_body, response, trade_frame, write_tables
from tickloom import cli
from tickloom.feeds import TRADES
from tickloom.queries.catalog import QUERIES
from tickloom.sources.bronze import Bronze
from tickloom.sources.gold import Gold


@pytest.fixture
def run(spark, tmp_path, lake, capsys, monkeypatch):
    """Provide a CLI runner that expands the DATA and LAKE path placeholders and returns stdout."""
    trades = [
        message(n, n, trade_frame("BTCUSDT", n, str(100 + 25 * n))) for n in range(2)
    ]
    data_dir = write_tables(
        tmp_path,
        trade_messages=trades,
        quote_responses=[response(1, 0, quote_body("IBM"))],
        price_aggregates=[bar("ETHUSDT", 0)],
    )
    monkeypatch.setattr(cli, "build_session", lambda name: spark)

    def run_command(command: str) -> str:
        args = shlex.split(command)
        cli.main([arg.replace("DATA", data_dir).replace("LAKE", lake) for arg in args])
        return capsys.readouterr().out

    return run_command


def test_individual_commands_build_and_query_each_layer(spark, lake, run):
    bronze = "--bronze LAKE/bronze"
    silver = "--silver LAKE/silver"
    gold = "--gold LAKE/gold"
    run(f"backfill --input DATA/trade_messages.parquet {bronze} --missing-only")
    run(
        f"ingest alphavantage --input DATA/quote_responses.parquet {bronze} --checkpoint LAKE/c"
    )
    assert "alphavantage/ingest_date=2026-03-02" in run(
        f"compact {bronze} --output LAKE/days"
    )
    run(f"deliver binance {bronze} {silver} --dates 2026-03-02")
    run(f"silver alphavantage {bronze} {silver}")
    assert run(f"sync {silver} --warehouse LAKE/copy").count("insert") == 2

    run(f"gold {silver} {gold}")
    assert run(f"check {silver} {gold}").count("not_null") == 11
    assert "112.5" in run(f"history BTCUSDT 2026-03-02T23:00 2026-03-02T23:00 {gold}")
    asset_class_sql = "SELECT classe_ativo, avg_price FROM fct_price_ticks JOIN dim_ativo USING (ativo_id)"
    assert "|cripto      |112.5" in run(f"sql '{asset_class_sql}' {silver} {gold}")
    run(f"refresh {silver} {gold}")
    assert to_sorted_tuples(Gold(spark, f"{lake}/gold").ledger.read()) == [
        (1, 2, 2, 1, 1, 1, 1)
    ]
    assert "refresh-00000001" in run(f"failures {gold}")
    assert "BTCUSDT moved 25.0%" in run(f"explain {gold} --run-id refresh-00000001")
    run(f"check {silver} {gold} --threshold-pct 30")
    assert "price_jump" not in run(f"failures {gold}")


def test_follow_and_report_commands_write_output_tables(spark, lake, run):
    run(
        "follow alerts --input DATA/trade_messages.parquet --output LAKE --checkpoint LAKE/c"
    )
    run("report dim_ativo --data DATA --save-to LAKE/assets")
    assert to_sorted_tuples(
        spark.read.parquet(f"{lake}/price_jump_alerts"), "message_id"
    ) == [(1,)]
    assert to_sorted_tuples(spark.read.parquet(f"{lake}/assets"), "symbol") == [
        ("ETHUSDT",)
    ]


def test_incremental_commands_update_silver_and_gold(spark, lake, run):
    run("backfill --input DATA/trade_messages.parquet --bronze LAKE/bronze")
    run("follow-bronze --bronze LAKE/bronze --silver LAKE/silver --checkpoint LAKE/c")
    run(
        "merge-gold --bars LAKE/silver/price_aggregates --gold LAKE/gold --load-id live"
    )
    run(
        "merge-gold --bars DATA/price_aggregates.parquet --gold LAKE/gold --load-id export"
    )
    facts = Gold(spark, f"{lake}/gold").star().with_dimensions()
    assert to_sorted_tuples(facts, "symbol", "avg_price") == [
        ("BTCUSDT", 112.5),
        ("ETHUSDT", 100),
    ]


def test_ingest_symbol_filter_ignores_whitespace_and_case(spark, lake, run):
    for name, symbols, expected_count in (
        ("kept", " ethusdt , BtcUsdt,", 2),
        ("other", "ethusdt", 0),
    ):
        path_args = f"--bronze LAKE/{name} --checkpoint LAKE/{name}-checkpoint"
        run(
            f"ingest binance --input DATA/trade_messages.parquet {path_args} --symbols '{symbols}'"
        )
        assert Bronze(spark, f"{lake}/{name}").read(TRADES).count() == expected_count


def test_rejects_unknown_source(run):
    with pytest.raises(SystemExit):
        run("silver kraken --bronze LAKE/bronze --silver LAKE/silver")


def test_stream_rejects_missing_input_path(run):
    with pytest.raises(FileNotFoundError):
        run(
            "follow uptime --input DATA/mistyped.parquet --output LAKE --checkpoint LAKE/c"
        )


def test_readme_documents_every_report():
    readme = Path(cli.__file__).parents[1].joinpath("README.md").read_text("utf-8")
    assert [name for name in QUERIES if f"- `{name}`:" not in readme] == []
