"""Model jobs: each takes (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsift.operators.salary_model import predict_salaries
from jobsift.operators.store import current_postings
from jobsift.sources.tables import Tables


def salary_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted VND salary midpoint of every current posting."""
    t = Tables(spark, data_dir)
    return predict_salaries(current_postings(t.stored_jobs, t.crawl_runs))
