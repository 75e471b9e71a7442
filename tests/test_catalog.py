import pytest
from pyspark.sql.functions import lit

from tests.compare import assert_same_rows, to_sorted_tuples
from tests.rows import DAY_MINUTES, bar, make_bars_df
from tickloom.feeds import TRADES
from tickloom.operators.star import build_staging_ticks
from tickloom.plans.catalog import PRODUCTION, deploy, publish_silver
from tickloom.sources.silver import Silver


def test_each_deploy_target_is_readable_by_name_from_other_sessions(spark, lake):
    def read_prices(table_name: str) -> list[tuple]:
        return to_sorted_tuples(spark.newSession().table(table_name), "avg_price")

    silver = Silver(spark, f"{lake}/it's silver")
    silver.load(make_bars_df(spark, bar("A", 0, 1), bar(None, None, 2, source=None)))
    deploy(spark, silver.location, f"{lake}/gold", target=PRODUCTION)
    new_bars = make_bars_df(spark, bar("B", DAY_MINUTES, 3)).withColumn(
        "notional", lit(9.0)
    )
    silver.replace_source(TRADES, new_bars)
    deploy(spark, silver.location, f"{lake}/gold")

    assert read_prices("gold.fct_price_ticks") == [(1,), (2,)]
    assert (
        read_prices("gold_dev.fct_price_ticks")
        == read_prices("silver.price_aggregates")
        == [(2,), (3,)]
    )
    other_session = spark.newSession()
    assert_same_rows(
        other_session.table("gold.stg_price_ticks"), build_staging_ticks(silver.read())
    )
    assert to_sorted_tuples(
        other_session.table("silver.price_aggregates"), "notional"
    ) == [(9,), (None,)]

    Silver(spark, f"{lake}/other").load(new_bars)
    with pytest.raises(ValueError, match="already names another table"):
        publish_silver(spark, f"{lake}/other", "silver")
