"""Fault tolerance tests: jobs must not depend on executor-local state."""

import pytest

from tallyline import catalog
from tests.support import assert_rows_equal, collect_rows


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name",
    [
        "word_rank",
        "contact_identity_clusters",
        "weekly_product_trend",
        "product_revenue",
    ],
)
def test_executor_loss_after_each_checkpoint_does_not_change_results(
    spark, data_dirs, monkeypatch, name
):
    query = catalog.queries()[name]
    dataframe_cls = type(spark.range(0))
    expected = collect_rows(query(spark, data_dirs["awkward"]))
    original_checkpoint = dataframe_cls.checkpoint
    simulated_losses = []

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulated_losses.append(simulate_executor_loss(spark))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    assert_rows_equal(query(spark, data_dirs["awkward"]), expected)
    assert simulated_losses
