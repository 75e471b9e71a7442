"""Command-line interface with one subcommand per job, for use from a shell or scheduler."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tickloom.feeds import FEEDS, QUOTES, SOURCES, TRADES, get_feed
from tickloom.functions.clock import MINUTE
from tickloom.functions.market import JUMP_THRESHOLD_PCT
from tickloom.operators.audit import failed_checks
from tickloom.operators.history import get_price_history
from tickloom.plans.bronze import append_missing_trades, backfill_trades
from tickloom.plans.catalog import DEVELOPMENT, PRODUCTION, CatalogSchemas, deploy
from tickloom.plans.compaction import compact_bronze
from tickloom.plans.follower import tail_hourly_files
from tickloom.plans.gold import (
    build_gold,
    check_star,
    explain_run,
    merge_into_star,
    register_gold,
    register_silver,
)
from tickloom.plans.refresh import (
    feeds_to_gold,
    run_live_cycle,
    refresh_gold,
    get_live_anomaly_reports,
)
from tickloom.plans.silver import merge_daily_batches, bronze_to_silver
from tickloom.plans.warehouse import sync_warehouse
from tickloom.queries.catalog import QUERIES
from tickloom.session import build_session
from tickloom.sources.bronze import Bronze
from tickloom.sources.gold import DEFAULT_DATASET, Gold
from tickloom.sources.inputs import read_with_schema, read_stream_with_schema
from tickloom.streaming.alerts import start_price_jump_alerts
from tickloom.streaming.dedupe import start_bounded_dedupe, start_record_dedupe
from tickloom.streaming.ingest import Symbols, start_ingest
from tickloom.streaming.latest_quotes import start_latest_quotes
from tickloom.streaming.moving_stats import start_moving_stats
from tickloom.streaming.runtime import StreamRun
from tickloom.streaming.silver import start_silver_updates
from tickloom.streaming.uptime import start_feed_uptime

# Maps each table-maintenance stream to its start function and input table.
_STREAMS = {
    "dedupe": (start_record_dedupe, "bronze_trades"),
    "bounded-dedupe": (start_bounded_dedupe, "trade_messages"),
    "alerts": (start_price_jump_alerts, "trade_messages"),
    "latest-quotes": (start_latest_quotes, "quote_responses"),
    "moving-stats": (start_moving_stats, "trade_messages"),
    "uptime": (start_feed_uptime, "trade_messages"),
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    result_df = args.job(build_session(f"tickloom {args.command}"), args)
    if result_df is None:
        return
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        result_df.show(args.show, truncate=False)


def _ingest(spark: SparkSession, given: Namespace) -> None:
    """Ingest one raw feed into Bronze."""
    symbols = (
        given.watchlists if given.symbols is None else {given.source: given.symbols}
    )
    ingest_args = given.input, symbols, given.bronze
    start_ingest(
        spark, given.source, *ingest_args, _build_stream_run(given)
    ).awaitTermination()


def _backfill(spark: SparkSession, given: Namespace) -> None:
    """Append captured trade frames to Bronze in one batch."""
    job = append_missing_trades if given.missing_only else backfill_trades
    job(read_with_schema(spark, given.input, "trade_messages"), given.bronze)


def _compact(spark: SparkSession, given: Namespace) -> DataFrame:
    """Compact Bronze into daily typed tables, and list the ledger entries."""
    bronze = Bronze(spark, given.bronze)
    lines_df = reduce(
        DataFrame.union, [bronze.lines(feed, given.dates) for feed in FEEDS]
    )
    return compact_bronze(lines_df, given.output).ledger.read()


def _silver(spark: SparkSession, given: Namespace) -> None:
    """Rebuild one source's bars in Silver from all of its Bronze files."""
    bronze_to_silver(spark, given.source, given.bronze, given.silver, given.bar_seconds)


def _deliver(spark: SparkSession, given: Namespace) -> None:
    """Merge one source's unprocessed Bronze loads and closed files into Silver."""
    records_df = Bronze(spark, given.bronze).read(get_feed(given.source), given.dates)
    merge_daily_batches(records_df, given.source, given.silver)


def _sync(spark: SparkSession, given: Namespace) -> DataFrame:
    """Sync the warehouse copy with Silver, and list the action per bar."""
    return sync_warehouse(spark, given.silver, given.warehouse)


def _gold(spark: SparkSession, given: Namespace) -> None:
    """Rebuild the Gold star schema from Silver."""
    build_gold(spark, given.silver, given.gold)


def _merge_gold(spark: SparkSession, given: Namespace) -> None:
    """Upsert a batch of bars into the Gold star schema without a full rebuild."""
    bars_df = read_with_schema(spark, given.bars, "price_aggregates")
    merge_into_star(bars_df, Gold(spark, given.gold), given.load_id)


def _check(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run the data quality checks, write the results to the audit table, and list them."""
    gold = _open_gold(spark, given)
    return gold.check_results(check_star(register_silver(spark, given.silver), gold))


def _failures(spark: SparkSession, given: Namespace) -> DataFrame:
    """List the checks that failed in a run, by default the latest."""
    return failed_checks(Gold(spark, given.gold).audit.read(), given.run_id)


def _explain(spark: SparkSession, given: Namespace) -> DataFrame:
    """Write and list a plain-language report for each failed check in a run."""
    return explain_run(_open_gold(spark, given), given.run_id)


def _history(spark: SparkSession, given: Namespace) -> DataFrame:
    """List one symbol's bars within an inclusive time range."""
    return get_price_history(
        Gold(spark, given.gold).star(), given.symbol, given.start, given.end
    )


def _refresh(spark: SparkSession, given: Namespace) -> DataFrame:
    """Rebuild and validate Gold, and report new anomalies; meant to run every 15 minutes."""
    gold = _open_gold(spark, given)
    run_no = refresh_gold(register_silver(spark, given.silver), gold)
    return gold.ledger.read([f"run_no={run_no}"])


def _chain(spark: SparkSession, given: Namespace) -> None:
    """Process both raw feeds through Bronze and Silver into a validated Gold star schema."""
    feeds_to_gold(
        spark,
        given.messages,
        given.responses,
        _resolve_symbols(given),
        given.lake,
        given.run_id,
    )


def _cycle(spark: SparkSession, given: Namespace) -> DataFrame:
    """Ingest new data, update every layer, and list the anomalies reported so far."""
    inputs = given.messages, given.responses, _resolve_symbols(given)
    return get_live_anomaly_reports(
        run_live_cycle(spark, *inputs, given.lake, given.at or datetime.now(UTC))
    )


def _deploy(spark: SparkSession, given: Namespace) -> None:
    """Build one target's star schema, and publish it and Silver to the catalog."""
    targets = {DEVELOPMENT: given.dev_schema, PRODUCTION: given.prod_schema}
    deploy(
        spark,
        given.silver,
        given.gold,
        CatalogSchemas(given.silver_schema, targets),
        given.target,
    )


def _follow_files(spark: SparkSession, given: Namespace) -> None:
    """Store newly completed lines from a listener's hourly files, and merge them into Silver."""
    tail_hourly_files(spark, given.bronze, given.silver)


def _follow(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job that keeps a table up to date."""
    start_stream, input_table = _STREAMS[given.stream]
    stream_df = read_stream_with_schema(
        spark, given.input, input_table, given.max_batch_bytes
    )
    start_stream(stream_df, given.output, _build_stream_run(given)).awaitTermination()


def _follow_bronze(spark: SparkSession, given: Namespace) -> None:
    """Merge new Bronze data from both sources into Silver, including files still being written."""
    start_silver_updates(
        spark, given.bronze, given.silver, _build_stream_run(given)
    ).awaitTermination()


def _sql(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run Spark SQL over Silver, staging and the star schema, using their published names."""
    register_gold(register_silver(spark, given.silver), Gold(spark, given.gold))
    return spark.sql(given.statement)


def _report(spark: SparkSession, given: Namespace) -> DataFrame:
    """Run a predefined query over a directory of input tables."""
    return QUERIES[given.name](spark, given.data)


def _open_gold(spark: SparkSession, given: Namespace) -> Gold:
    return Gold(spark, given.gold, given.dataset, given.threshold_pct)


def _resolve_symbols(given: Namespace) -> Symbols:
    overrides = {TRADES.source: given.trade_symbols, QUOTES.source: given.quote_symbols}
    overrides = {
        source: symbols for source, symbols in overrides.items() if symbols is not None
    }
    if overrides and given.watchlists:
        raise ValueError("give the symbols either as lists or as --watchlists")
    return given.watchlists or overrides


def _parse_date(text: str) -> date | None:
    return None if text == "undated" else date.fromisoformat(text)


def _build_stream_run(given: Namespace) -> StreamRun:
    return StreamRun(given.checkpoint, given.every, given.max_batch_bytes)


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tickloom", description="Market-data jobs on Spark.")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, job: Callable, *path_options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument("--show", type=int, default=20, metavar="ROWS")
            subparser.add_argument(
                "--save-to", metavar="PATH", help="a new folder for all rows"
            )
        return subparser

    ingest = add_command("ingest", _ingest, "input", "bronze", "checkpoint")
    backfill = add_command("backfill", _backfill, "input", "bronze")
    compact = add_command("compact", _compact, "bronze", "output")
    rebuild = add_command("silver", _silver, "bronze", "silver")
    deliver = add_command("deliver", _deliver, "bronze", "silver")
    add_command("sync", _sync, "silver", "warehouse")
    add_command("gold", _gold, "silver", "gold")
    merge = add_command("merge-gold", _merge_gold, "bars", "gold")
    check = add_command("check", _check, "silver", "gold")
    failures = add_command("failures", _failures, "gold")
    explain = add_command("explain", _explain, "gold")
    history = add_command("history", _history, "gold")
    refresh = add_command("refresh", _refresh, "silver", "gold")
    chain = add_command("chain", _chain, "messages", "responses", "lake")
    cycle = add_command("cycle", _cycle, "messages", "responses", "lake")
    deployment = add_command("deploy", _deploy, "silver", "gold")
    add_command("follow-files", _follow_files, "bronze", "silver")
    follow = add_command("follow", _follow, "input", "output", "checkpoint")
    follow_bronze = add_command(
        "follow-bronze", _follow_bronze, "bronze", "silver", "checkpoint"
    )
    sql = add_command("sql", _sql, "silver", "gold")
    report = add_command("report", _report, "data")

    for subparser in (ingest, rebuild, deliver):
        subparser.add_argument("source", choices=SOURCES)
    symbols_group = ingest.add_mutually_exclusive_group()
    symbols_group.add_argument(
        "--symbols", metavar="A,B", help="in any case, and padded or not"
    )
    for subparser in (symbols_group, chain, cycle):
        subparser.add_argument(
            "--watchlists", metavar="PATH", help="by default the built-in lists"
        )
    for subparser in (chain, cycle):
        subparser.add_argument("--trade-symbols", metavar="A,B")
        subparser.add_argument("--quote-symbols", metavar="A,B")
    for subparser in (ingest, follow, follow_bronze):
        subparser.add_argument(
            "--every", type=_parse_seconds, metavar="SECONDS", help="never stop"
        )
        subparser.add_argument("--max-batch-bytes", type=int)
    for subparser in (failures, explain, chain):
        subparser.add_argument("--run-id", required=subparser is explain)
    for subparser in (check, explain, refresh):
        subparser.add_argument(
            "--dataset", default=DEFAULT_DATASET, help="its name in the audit"
        )
        subparser.add_argument(
            "--threshold-pct", type=float, default=JUMP_THRESHOLD_PCT
        )
    for subparser in (compact, deliver):
        subparser.add_argument(
            "--dates", type=_parse_date, nargs="+", help="or 'undated'; by default all"
        )
    cycle.add_argument(
        "--at", type=datetime.fromisoformat, help="the cycle's time; by default now"
    )
    deployment.add_argument(
        "--target", choices=(DEVELOPMENT, PRODUCTION), default=DEVELOPMENT
    )
    for layer, schema in {
        "silver": CatalogSchemas().silver,
        **CatalogSchemas().gold,
    }.items():
        deployment.add_argument(f"--{layer}-schema", default=schema)
    backfill.add_argument(
        "--missing-only", action="store_true", help="skip trades that it holds"
    )
    rebuild.add_argument("--bar-seconds", type=_parse_seconds, default=MINUTE)
    merge.add_argument(
        "--load-id", required=True, help="the name under which rejects are kept"
    )
    history.add_argument("symbol")
    for bound in ("start", "end"):
        history.add_argument(
            bound, type=datetime.fromisoformat, help="UTC without an offset"
        )
    follow.add_argument("stream", choices=_STREAMS)
    sql.add_argument("statement")
    report.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of %(choices)s"
    )
    return parser
