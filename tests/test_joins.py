import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from tests.compare import assert_same_rows, to_sorted_tuples
from tickloom.operators import joins


@pytest.fixture
def sides(spark, monkeypatch):
    """Return a skewed DataFrame (half the rows have key 0) and a lookup too large to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = session.range(0, 6400, 1, 32).selectExpr(
        "nullif(id * (id % 2), 7) AS key", "id"
    )
    return skewed_df, session.range(5000).selectExpr("id % 4000 AS key", "id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_plain_join(sides, how):
    skewed_df, lookup_df = sides
    assert_same_rows(
        joins.lookup_join(skewed_df, lookup_df, ["key"], how),
        skewed_df.join(lookup_df, "key", how),
    )


def test_lookup_join_spreads_hot_key_across_tasks(sides):
    joined_df = joins.lookup_join(*sides, ["key"], "semi").withColumn(
        "task", spark_partition_id()
    )
    rows_per_task = [
        count
        for (count,) in to_sorted_tuples(
            joined_df.filter("key = 0").groupBy("task").count(), "count"
        )
    ]
    assert sum(rows_per_task) == 3200
    assert max(rows_per_task) <= 3200 / 3


@pytest.mark.parametrize("counted", ["true", "key != 0", "false"])
def test_skew_join_result_is_independent_of_key_counts(sides, counted):
    skewed_df, lookup_df = sides
    joined_df = joins.skew_join_with_counts(
        *sides, skewed_df.filter(counted).groupBy("key").count(), F.hash("id")
    )
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key"))


def test_skew_join_spreads_hot_key_across_tasks(sides):
    skewed_df, _ = sides
    joined_df = joins.skew_join_with_counts(
        *sides, skewed_df.groupBy("key").count(), F.hash("id")
    )
    hot_key_df = joined_df.withColumn("task", spark_partition_id()).filter("value = 0")
    rows_per_task = [
        count
        for (count,) in to_sorted_tuples(hot_key_df.groupBy("task").count(), "count")
    ]
    assert sum(rows_per_task) == 3200
    assert max(rows_per_task) <= 3200 / 3


def test_fits_broadcast_depends_on_table_size(sides):
    _, lookup_df = sides
    assert joins.fits_broadcast(lookup_df.limit(10))
    assert not joins.fits_broadcast(lookup_df)
