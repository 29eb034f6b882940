from unittest.mock import Mock

import pytest
from quillprint.runtime.parallel import (
    get_parallelism,
    run_concurrently,
    repartition_if_skewed,
)
from quillprint.runtime.sizing import (
    BROADCAST_SETTING,
    is_broadcastable,
    measure_table_size,
)
from quillprint.runtime.workspace import cached, new_scratch_path


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_paths_use_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    first, second = (new_scratch_path(session, "job") for _ in range(2))
    assert first.startswith("hdfs:///shared/job-") and first != second
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_cluster_session(None), "job")


def test_is_broadcastable_accounts_for_row_size(spark, configure):
    configure(BROADCAST_SETTING, 10_000)
    large_rows_df = spark.range(2).selectExpr(
        "array(struct(repeat('é', 3000)), null) AS nested"
    )
    assert is_broadcastable(spark.range(1_000)) and not is_broadcastable(large_rows_df)
    assert measure_table_size(large_rows_df.limit(0)) == (0, 0)


def test_repartitions_only_underpartitioned_or_skewed_input(spark):
    balanced_df = spark.range(100, numPartitions=get_parallelism(spark))
    assert repartition_if_skewed(balanced_df, "id") is balanced_df
    for skewed_df in (balanced_df.coalesce(1), balanced_df.filter("id < 30")):
        partition_sizes = (
            repartition_if_skewed(skewed_df, "id").rdd.glom().map(len).collect()
        )
        assert (
            len(partition_sizes) == get_parallelism(spark) and min(partition_sizes) > 0
        )


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [9, 1, 5, 2]) == [
        9,
        1,
        5,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])


def test_cached_unpersists_on_exception(spark):
    with pytest.raises(InterruptedError), cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
        raise InterruptedError
    assert not df.storageLevel.useDisk
