import hashlib
import statistics
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import array, col, explode, lit

from tests.compare import records, to_sorted_tuples
from tests.rows import at, bar, make_bars_df
from tickloom.feeds import get_feed
from tickloom.functions import clock, keys, market, moments, text


def apply_to_values(spark, function, values, sql_type="string") -> list:
    column = explode(array(*[lit(value).cast(sql_type) for value in values]))
    results = (
        spark.range(1).select(column.alias("value")).select(function(col("value")))
    )
    return [row["result"] for row in records(results.toDF("result"))]


def test_to_number_parses_only_finite_decimals(spark):
    valid_cases = {
        "12.50": 12.5,
        " -3 ": -3,
        "+1e2": 100,
        "1E-2": 0.01,
        ".5": 0.5,
        "7.": 7,
        "0": 0,
    }
    invalid_inputs = [
        None,
        "",
        " ",
        "n/a",
        "--",
        "1,204.50",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
    ]
    actual = apply_to_values(spark, text.to_number, [*valid_cases, *invalid_inputs])
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_parse_instant_applies_offset_and_defaults_to_utc(spark):
    noon = datetime(2026, 3, 2, 12)
    valid_cases = {
        "2026-03-02T12:00:00": noon,
        "2026-03-02T12:00Z": noon,
        "2026-03-02T09:00:00-03:00": noon,
        "2026-03-02T17:45:00+0545": noon,
        "2026-03-02T12:00:00.000001+00:00": noon + timedelta(microseconds=1),
    }
    invalid_inputs = [
        None,
        "",
        "now",
        "2026",
        "2026-03-02",
        "12:00:00",
        "2026-02-30T00:00:00Z",
    ]
    actual = apply_to_values(
        spark, clock.parse_instant, [*valid_cases, *invalid_inputs]
    )
    assert actual == [*valid_cases.values(), *[None] * len(invalid_inputs)]


def test_iso_timestamps_round_trip(spark):
    timestamps = ["2026-03-02T23:59:59.000001+00:00", "1969-12-31T00:00:00+00:00"]
    assert (
        apply_to_values(
            spark,
            lambda value: clock.format_iso_timestamp(clock.parse_instant(value)),
            timestamps,
        )
        == timestamps
    )


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    def floor_to_minute(millis):
        return clock.floor_time(clock.from_epoch_millis(millis), clock.MINUTE)

    epoch = datetime(1970, 1, 1)
    actual = apply_to_values(
        spark, floor_to_minute, [-1, 0, 59_999, 2**63 - 1], "bigint"
    )
    assert actual == [epoch - clock.MINUTE, epoch, epoch, None]


def test_floor_time_rejects_zero_length_period(spark):
    with pytest.raises(ValueError, match="positive length"):
        clock.floor_time("window_start", timedelta(0))


def test_calendar_fields_are_utc(spark):
    extractors = (clock.utc_date, clock.utc_hour, clock.utc_minute, clock.utc_weekday)
    calendar = make_bars_df(spark, bar("A", 59)).select(
        [extract("window_start") for extract in extractors]
    )
    assert to_sorted_tuples(calendar) == [(date(2026, 3, 2), 23, 59, 2)]


def test_surrogate_key_hashes_columns_as_strings(spark):
    def md5(value: str) -> str:
        return hashlib.md5(value.encode()).hexdigest()

    bars = make_bars_df(spark, bar("雾 USDT", 0), bar(None, None))
    key = keys.bar_key(col("symbol"), col("window_start"))
    assert to_sorted_tuples(bars.select("window_start", key)) == [
        (at(0), md5("雾 USDT-2026-03-02 23:00:00+00")),
        (None, md5("_null_-_null_")),
    ]


def test_crypto_asset_class_requires_exact_suffix(spark):
    actual = apply_to_values(
        spark, market.asset_class, ["BTCUSDT", "btcusdt", "BTCUSDT ", "ETHBTC", None]
    )
    assert actual == ["cripto", "acao", "acao", "acao", "acao"]


def test_pooled_stddev_is_numerically_stable_for_large_prices(spark):
    groups = [[1e6, 1e6 + 0.01], [1e6 + 0.03], [1e6 - 0.02, 1e6, 1e6 + 0.02]]
    bars = [
        bar("A", 0, statistics.fmean(prices), tick_count=len(prices))
        | {"price_volatility": statistics.stdev(prices) if len(prices) > 1 else None}
        for prices in groups
    ]
    stat_columns = col("tick_count"), col("avg_price"), col("price_volatility")
    [(pooled,)] = to_sorted_tuples(
        make_bars_df(spark, *bars).agg(moments.pooled_stddev(*stat_columns))
    )
    assert pooled == pytest.approx(statistics.stdev(sum(groups, [])), rel=1e-6)


def test_get_feed_rejects_unknown_source():
    with pytest.raises(ValueError, match="unknown source"):
        get_feed("Binance")
