"""Test that results are unchanged when simulated executor loss drops shuffle output mid-job."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from runrate.llm import queries

_EXECUTOR_LOSS_INTERVAL_SECONDS = 0.3
_MAX_EXECUTOR_LOSSES = 20


@pytest.mark.parametrize(
    "query", [queries.copied_lines, queries.repeated_strings, queries.near_duplicates]
)
def test_query_recovers_from_lost_shuffle_output(spark, sample_source, query):
    def run_query() -> list:
        return sorted(query(spark, sample_source).collect())

    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(run_query)
        for _ in range(_MAX_EXECUTOR_LOSSES):
            if wait([future], _EXECUTOR_LOSS_INTERVAL_SECONDS).not_done:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
    assert future.result() == run_query()
