from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from roadair import session
from roadair.sources.inputs import read_input


def stub_session(master: str, configured_dir: str | None):
    """Return a minimal SparkSession stub for resolving the shared directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf=SimpleNamespace(get=lambda *_: configured_dir)
    )


def test_work_dirs_are_unique_and_under_configured_shared_dir():
    cluster = stub_session("yarn", "hdfs:///shared/")
    assert session.new_work_dir(cluster, "gold").startswith(
        "hdfs:///shared/roadair-work/gold-"
    )
    assert session.new_work_dir(cluster, "gold") != session.new_work_dir(
        cluster, "gold"
    )


def test_shared_dir_config_is_optional_only_in_local_mode():
    local_session = stub_session("local[2]", None)
    assert session.get_shared_dir(local_session) == session.get_shared_dir(
        local_session
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(stub_session("yarn", None))


def test_defaults_do_not_override_explicit_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.codegen.useIdInClassName", "true")
    session.apply_defaults(new_session)
    assert new_session.conf.get("spark.sql.codegen.useIdInClassName") == "true"
    assert spark.conf.get("spark.sql.codegen.useIdInClassName") == "false"


def test_run_concurrently_propagates_exceptions(spark):
    assert session.run_concurrently(spark, spark.range(3).count, lambda: "done") == [
        3,
        "done",
    ]
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_partition_size_is_bounded_regardless_of_core_count(spark, tmp_path):
    table_40mb = pa.table({"x": np.random.default_rng(4).random(5_000_000)})
    pq.write_table(table_40mb, tmp_path / "large.parquet", row_group_size=100_000)
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.files.minPartitionNum", "1")
    df = read_input(new_session, str(tmp_path), "large")
    assert df.rdd.getNumPartitions() >= 3
    assert df.hint("rebalance", "x").rdd.getNumPartitions() >= 3
