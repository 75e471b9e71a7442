from unittest.mock import Mock

import pytest

from tickloom import session


def make_mock_session(master: str, checkpoint_dir: str | None) -> Mock:
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_scratch_dirs_are_unique_and_under_configured_shared_dir():
    spark = make_mock_session("yarn", "hdfs:///shared/")
    first_dir, second_dir = (session.new_scratch_dir(spark, "gold") for _ in range(2))
    assert first_dir.startswith("hdfs:///shared/gold-") and first_dir != second_dir


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_mock_session("yarn", None))


def test_defaults_do_not_override_session_config(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.files.minPartitionNum": "5",
    }
    with session.default_settings(spark, defaults):
        assert [spark.conf.get(key) for key in defaults] == ["8", "5"]
    assert [spark.conf.get(key, None) for key in defaults] == ["8", None]
