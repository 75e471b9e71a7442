from tests.compare import to_sorted_tuples
from tests.rows import at, make_df, quote_record, trade_record
from tickloom.feeds import QUOTES
from tickloom.operators.dedupe import dedupe_quotes, dedupe_trades


def test_keeps_earliest_record_and_ranks_unparseable_timestamps_last(spark):
    duplicates = [
        trade_record("A", 1, "1", arrival="unknown"),
        trade_record("A", 1, "2", arrival="2026-03-02T20:00:05-03:00"),
        trade_record("A", 1, "3", arrival="2026-03-02T23:00:01Z"),
    ]
    deduped = dedupe_trades(make_df(spark, "bronze_trades", duplicates))
    assert to_sorted_tuples(deduped, "ingested_at", "price") == [(at(0, 1), "3")]


def test_breaks_ties_lexicographically_with_nulls_last(spark):
    duplicates = [trade_record("A", 1, price) for price in (None, "9", "10")]
    assert to_sorted_tuples(
        dedupe_trades(make_df(spark, "bronze_trades", duplicates)), "price"
    ) == [("10",)]


def test_records_with_null_keys_are_not_deduplicated(spark):
    keys = [("A", 1), ("A", None), ("a", 1), (None, 1)]
    records = make_df(
        spark, "bronze_trades", [trade_record(*key) for key in keys] * 2 + [{}] * 2
    )
    assert to_sorted_tuples(dedupe_trades(records), "symbol", "trade_id") == [
        ("A", 1),
        *[("A", None)] * 2,
        ("a", 1),
        *[(None, 1)] * 2,
        *[(None, None)] * 2,
    ]


def test_repeated_quote_price_is_deduplicated_unless_key_includes_volume(spark):
    prices = ["12.50", "13", "12.50", "12.5000"]
    quotes = [
        quote_record("IBM", price, n, volume=str(n)) for n, price in enumerate(prices)
    ]
    records = make_df(spark, "bronze_quotes", quotes)
    assert to_sorted_tuples(dedupe_quotes(records), "volume", "copies") == [
        ("0", 2),
        ("1", 1),
        ("3", 1),
    ]
    assert dedupe_quotes(records, [*QUOTES.key, "volume"]).count() == 4
