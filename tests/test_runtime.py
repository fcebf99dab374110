from types import SimpleNamespace

import pytest

from tabwright import runtime, storage


def make_stub_session(master, checkpoint_dir):
    """Return a SparkSession stub with only the attributes ``get_shared_folder`` needs."""
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


def test_get_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        storage.get_shared_folder(make_stub_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_stub_session("yarn", None))


def test_collect_bounded_enforces_row_limit(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        runtime.collect_bounded(spark.range(4), 3, "rows")


def test_default_settings_respect_session_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with runtime.default_settings(spark, {configured_key: "99", unset_key: "99"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "4",
            "99",
        )
    assert spark.conf.get(unset_key, None) is None


def test_parallel_steps_inherit_local_properties_and_propagate_exceptions(spark):
    context = spark.sparkContext
    context.setLocalProperty("owner", "tests")
    property_values = runtime.parallel_map(
        spark, context.getLocalProperty, ["owner", "other"]
    )
    assert property_values == ["tests", None]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)
