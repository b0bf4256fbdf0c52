"""Test that multi-step jobs return the same result when executors are lost between steps."""

from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter

from hirelens.plans.catalogue import named_queries
from tests.support import assert_rows_equal


def simulate_executor_loss(spark) -> None:
    """Discard all shuffle output and cached blocks, as Spark does when their executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark):
    """Simulate the loss of all executors after each checkpoint, collect or Parquet write."""

    def with_executor_loss(action):
        def wrapper(*args, **kwargs):
            result = action(*args, **kwargs)
            simulate_executor_loss(spark)
            return result

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as patch:
        patch_targets = {
            "checkpoint": df_class,
            "collect": df_class,
            "parquet": DataFrameWriter,
        }
        for method_name, cls in patch_targets.items():
            patch.setattr(
                cls, method_name, with_executor_loss(getattr(cls, method_name))
            )
        yield


@pytest.mark.parametrize("name", ["skill_communities", "classify_roles"])
def test_executor_loss_does_not_change_results(spark, awkward_dir, name):
    query = named_queries()[name]
    expected = query(spark, awkward_dir).collect()
    with losing_executors(spark):
        assert_rows_equal(query(spark, awkward_dir), expected)
