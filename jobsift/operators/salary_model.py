"""Learn a posting's VND salary midpoint from the rest of its record.

Features come from everything in a record except the salary itself: the
experience requirement in years, the city, the number of headings, and the skills the description and requirements ask for. A
random forest (Spark ML; each tree level is one distributed pass over the
data) is trained on labeled postings outside the hold-out set; a posting is held out when the CRC-32 of its URL is
divisible by 5, so the split is stable across runs and machines.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.postings import (
    EXPERIENCE_KEYS,
    SKILLS,
    _skill_pattern,
    city_of,
    first_present,
    salary_facts,
    skill_text,
    with_experience,
)

HOLDOUT_MODULUS = 5
CITY_FEATURES = 64


def salary_features(postings: DataFrame) -> DataFrame:
    """posting_url, label (VND midpoint or NULL), holdout flag and raw features."""
    record = F.col("record")
    exp_text = first_present(record, EXPERIENCE_KEYS)
    text = F.col("skill_text")
    skills = [F.when(text.rlike(_skill_pattern(s)), 1.0).otherwise(0.0).alias(f"skill_{i}") for i, s in enumerate(SKILLS)]
    facts = salary_facts(postings).select("posting_url", F.col("mid_vnd").alias("label"))
    raw = postings.withColumn("skill_text", skill_text(record)).select(
        "posting_url",
        city_of(record).alias("city"),
        exp_text.alias("raw_exp"),
        F.size(F.map_keys(record)).cast("double").alias("n_fields"),
        *skills,
    )
    exp = F.col("e")
    base = with_experience(raw, "raw_exp").select(
        "posting_url",
        "city",
        F.coalesce(exp["min_years"].cast("double"), F.lit(-1.0)).alias("exp_min"),
        F.coalesce(exp["max_years"].cast("double"), F.lit(-1.0)).alias("exp_max"),
        "n_fields",
        *[f"skill_{i}" for i in range(len(SKILLS))],
    )
    labeled = F.col("label").isNotNull()
    holdout = labeled & ((F.crc32(F.encode("posting_url", "UTF-8")) % HOLDOUT_MODULUS) == 0)
    return base.join(facts, "posting_url", "left").withColumn("labeled", labeled).withColumn("holdout", holdout)


def salary_pipeline(seed: int = 7) -> Pipeline:
    skill_columns = [f"skill_{i}" for i in range(len(SKILLS))]
    stages = [
        # Hashed, so that no list of all cities is gathered anywhere.
        FeatureHasher(inputCols=["city"], outputCol="city_vec", numFeatures=CITY_FEATURES),
        VectorAssembler(inputCols=["city_vec", "exp_min", "exp_max", "n_fields", *skill_columns], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=60, maxDepth=8, seed=seed),
    ]
    return Pipeline(stages=stages)


def predict_salaries(postings: DataFrame) -> DataFrame:
    """posting_url, predicted_mid_vnd (positive), labeled, holdout."""
    features = salary_features(postings).persist()
    training = features.where(F.col("labeled") & ~F.col("holdout"))
    model = salary_pipeline().fit(training)
    # One scalar: the smallest training label keeps every prediction positive.
    floor = training.agg(F.min("label")).first()[0] or 1.0
    scored = model.transform(features)
    return scored.select(
        "posting_url",
        F.greatest(F.col("prediction"), F.lit(float(floor))).cast("double").alias("predicted_mid_vnd"),
        "labeled",
        "holdout",
    )
