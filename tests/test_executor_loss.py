"""Check that query results are recoverable after executor-local state is lost."""

import pytest

from fieldtrace.plans import blocks, register, scores
from tests.comparison import assert_same_rows


def simulate_executor_loss(spark) -> None:
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "query",
    [
        register.parcels_without_pixels,
        blocks.spatial_group_folds,
        scores.acreage_block_bootstrap,
    ],
    ids=lambda query: query.__name__,
)
def test_result_is_unchanged_after_executor_loss(spark, sample_dir, query):
    result = query(spark, sample_dir)
    expected = result.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result, expected)
