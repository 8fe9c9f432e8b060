"""The corpus pipeline stage by stage, and that labels kept for evaluation teach nothing."""

import tempfile
import zlib

import pytest
from pyspark.sql import functions as F
from jobsift.llm import queries


@pytest.mark.parametrize("job, table, column, held", [
    (queries.toxicity_scores, "labels", "toxic", lambda crc: crc % 5 == 0),
    (queries.quality_scores, "labels", "quality", lambda crc: crc % 4 == 2),
    (queries.document_languages, "documents", "lang", lambda crc: crc % 3 == 1),
])
def test_held_out_labels_teach_nothing(spark, sf001, job, table, column, held):
    found = []
    for changed in (False, True):
        folder = tempfile.mkdtemp(prefix="fold-test-")
        for name in ("documents", "labels"):
            rows = spark.read.parquet(f"{sf001}/{name}.parquet")
            if changed and name == table:
                kept = F.udf(lambda i: held(zlib.crc32(str(i).encode())), "boolean")("doc_id")
                other = F.lit("zz") if column == "lang" else 1 - F.col(column)
                rows = rows.withColumn(column, F.when(kept, other.cast(rows.schema[column].dataType)).otherwise(F.col(column)))
            rows.write.parquet(f"{folder}/{name}.parquet")
        found.append({r["doc_id"]: r for r in job(spark, folder).collect()})
    first, second = found
    assert all(r["held_out"] == held(zlib.crc32(str(i).encode())) for i, r in first.items())
    assert max(abs(r["score"] - second[i]["score"]) for i, r in first.items()) < 1e-6
