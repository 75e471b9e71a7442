"""Per-minute price series for each asset and the indicators derived from them."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    log,
    max_by,
    min_by,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from tickloom.functions.clock import MINUTE, periods_between, add_interval, utc_date
from tickloom.functions.columns import all_not_null
from tickloom.functions.market import JUMP_THRESHOLD_PCT, asset_class, change_pct
from tickloom.operators.sequences import (
    in_own_day,
    minute_range_window,
    with_day,
    with_exponential_average,
    with_day_overlap,
    with_previous,
    drop_day_overlap,
)
from tickloom.operators.star import ASSET_MINUTE_KEY

# Returns this close to zero are floating-point noise from averaging equal prices.
_RETURN_EPSILON = 1e-12


def compute_minute_prices(bars: DataFrame) -> DataFrame:
    """Average the positive ``avg_price`` values into one ``price`` per symbol and minute."""
    valid_bars = bars.filter(all_not_null(*ASSET_MINUTE_KEY) & (col("avg_price") > 0))
    return valid_bars.groupBy(*ASSET_MINUTE_KEY).agg(avg("avg_price").alias("price"))


def _with_previous_price(prices: DataFrame) -> DataFrame:
    return with_previous(
        with_day(prices),
        ["symbol"],
        "window_start",
        [col("day")],
        previous_start="window_start",
        previous_price="price",
    )


def detect_inter_bar_jumps(
    bars: DataFrame, threshold_pct: float = JUMP_THRESHOLD_PCT
) -> DataFrame:
    """Return moves from a symbol's previous price whose magnitude exceeds ``threshold_pct``."""
    price_changes = _with_previous_price(compute_minute_prices(bars)).select(
        *ASSET_MINUTE_KEY,
        "previous_start",
        periods_between("previous_start", "window_start", MINUTE).alias("gap_minutes"),
        "previous_price",
        "price",
        change_pct(col("previous_price"), col("price")).alias("change_pct"),
    )
    return price_changes.filter(F.abs("change_pct") > threshold_pct)


def compute_moving_averages(
    bars: DataFrame, spans: tuple[int, ...] = (5, 15, 60)
) -> DataFrame:
    """Compute trailing averages over ``spans`` clock minutes and the longest span's price count."""
    max_span = max(spans)
    averages = {
        f"ma_{span}": avg("price").over(minute_range_window(1 - span, 0))
        for span in spans
    }
    counts = {
        f"minutes_{max_span}": count("*").over(minute_range_window(1 - max_span, 0))
    }
    prices = with_day_overlap(compute_minute_prices(bars), before=max_span - 1)
    return drop_day_overlap(prices.withColumns(averages | counts))


def forward_fill_prices(bars: DataFrame, max_age_minutes: int = 15) -> DataFrame:
    """Forward-fill up to ``max_age_minutes`` missing minutes between two observed prices."""
    missing_minutes = periods_between("previous_start", "window_start", MINUTE) - 1
    fill_count = least(coalesce(missing_minutes, lit(0)), lit(max_age_minutes)).cast(
        "int"
    )
    age = col("age_minutes")
    # Age 0 is the observed row; higher ages fill the gap that precedes it.
    grid = _with_previous_price(compute_minute_prices(bars)).withColumn(
        "age_minutes", explode(sequence(lit(0), fill_count))
    )
    filled_start = add_interval("previous_start", MINUTE, age)
    return grid.select(
        "symbol",
        when(age == 0, col("window_start"))
        .otherwise(filled_start)
        .alias("window_start"),
        when(age == 0, col("price")).otherwise(col("previous_price")).alias("price"),
        age,
    )


def rank_daily_top_movers(bars: DataFrame, places: int = 5) -> DataFrame:
    """Return the top symbols per UTC date and asset class by absolute open-to-close return."""
    daily_changes = (
        compute_minute_prices(bars)
        .groupBy(utc_date("window_start").alias("trade_date"), "symbol")
        .agg(
            count("*").alias("minutes"),
            min_by("price", "window_start").alias("first_price"),
            max_by("price", "window_start").alias("last_price"),
        )
        .filter(col("minutes") >= 2)
        .withColumn("classe_ativo", asset_class(col("symbol")))
        .withColumn("change_pct", change_pct(col("first_price"), col("last_price")))
    )
    # Spark pushes the row_number limit down into each task before the shuffle.
    rank_window = Window.partitionBy("trade_date", "classe_ativo").orderBy(
        F.abs("change_pct").desc(), "symbol"
    )
    ranked = daily_changes.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )
    return ranked.select(
        "trade_date",
        "classe_ativo",
        "place",
        "symbol",
        "first_price",
        "last_price",
        "change_pct",
    )


def compute_daily_realized_volatility(bars: DataFrame) -> DataFrame:
    """Compute the volatility of one-minute returns and the max drawdown per symbol and UTC date."""
    price, peak = col("price"), col("peak")
    cumulative_window = minute_range_window(Window.unboundedPreceding, 0)
    returns = with_day_overlap(compute_minute_prices(bars), before=1).withColumns(
        {
            "log_return": log(price / F.max(price).over(minute_range_window(-1, -1))),
            "peak": F.max(when(in_own_day(), price)).over(cumulative_window),
        }
    )
    daily_stats = (
        returns.filter(in_own_day())
        .groupBy("symbol", "day")
        .agg(
            F.min(utc_date("window_start")).alias("trade_date"),
            count("*").alias("priced_minutes"),
            count("log_return").alias("return_count"),
            sqrt(F.sum(F.pow("log_return", 2))).alias("realized_volatility"),
            F.max((peak - price) / peak * 100).alias("max_drawdown_pct"),
        )
    )
    return daily_stats.drop("day")


def compute_ewma_volatility(bars: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute EWMA volatility and each return's ratio to the previous volatility (``surprise``)."""
    returns = _with_previous_price(compute_minute_prices(bars)).filter(
        col("previous_price").isNotNull()
    )
    raw_return = log(col("price") / col("previous_price"))
    log_return = when(F.abs(raw_return) > _RETURN_EPSILON, raw_return).otherwise(0.0)
    returns = returns.select(*ASSET_MINUTE_KEY, "day", log_return.alias("log_return"))
    variances = with_exponential_average(returns, F.pow("log_return", 2), decay)
    return variances.select(
        *ASSET_MINUTE_KEY,
        "log_return",
        sqrt("average").alias("volatility"),
        try_divide("log_return", sqrt("previous_average")).alias("surprise"),
    )
