"""Tests for the logistic regression baseline in a Spark session shared with other jobs."""

from pyspark.sql import Observation
from pyspark.sql import functions as F

from redeemark.plans.training.baseline import logistic_baseline


def test_receipts_are_scored_after_another_job_observed_a_metric(spark, small_dir):
    spark.range(3).observe(Observation(), F.count("*")).collect()
    probabilities = [
        row.probability for row in logistic_baseline(spark, small_dir).collect()
    ]
    assert len(set(probabilities)) > 1 and all(
        0 < probability < 1 for probability in probabilities
    )
