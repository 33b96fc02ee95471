"""Compare full-corpus reports with reference SQL, including under repeated shuffle output loss."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tests.comparison import assert_same_rows, records, run_sql
from tillmark.crosscheck import get_reference_sql
from tillmark.llm import reports

_JOBS_BETWEEN_FAILURES = 5


def run_reference_sql(corpus_dir: str, query_name: str) -> list[dict]:
    return run_sql(corpus_dir, get_reference_sql(query_name), ("documents", "pages"))


@contextmanager
def losing_shuffle_outputs(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle map outputs every few jobs."""
    status_tracker = spark.sparkContext.statusTracker()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def get_latest_job_id() -> int:
        return max(status_tracker.getActiveJobsIds(), default=-1)

    def inject_failures() -> bool:
        next_failure_job_id, stage_retried = 0, False
        while not stop_event.wait(0.01):
            if (job_id := get_latest_job_id()) >= next_failure_job_id:
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                next_failure_job_id = job_id + _JOBS_BETWEEN_FAILURES
            stages = map(
                status_tracker.getStageInfo, status_tracker.getActiveStageIds()
            )
            stage_retried = stage_retried or any(
                stage and stage.currentAttemptId for stage in stages
            )
        return stage_retried

    with ThreadPoolExecutor(1) as pool:
        injection_future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert injection_future.result(), "no stage had to run again"


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (reports.language_model_scores, "unigram_scores"),
        (reports.repeated_passage_removal, "repeated_passage_removal"),
        (reports.near_duplicate_components, "near_duplicate_components"),
    ],
)
def test_results_are_unaffected_by_shuffle_output_loss(
    spark, delivered, as_if_large, report, statement
):
    expected = run_reference_sql(delivered, statement)
    with losing_shuffle_outputs(spark):
        actual = records(report(spark, delivered).select(*expected[0]))
    assert_same_rows(actual, expected)


def test_applies_longest_matching_rule_to_each_page(spark, delivered):
    expected = run_reference_sql(delivered, "fitting_crawl_rules")
    assert_same_rows(
        reports.url_verdicts(spark, delivered).select(*expected[0]), expected
    )
