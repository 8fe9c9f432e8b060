"""Bounded samples of labelled texts to fit classifiers on, and the split that keeps rows out."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows in a sample whatever the number of labels, and bytes of a text in it. Longer texts
#: are judged like all others, but not learned from.
ROWS = 12_000
TEXT_BYTES = 20_000


def fold(id_col: str, folds: int) -> Column:
    """crc32 of the id as text, modulo ``folds``; an id that is null has no fold."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def balanced(labelled: DataFrame, per_label: int, seed: int = 5) -> DataFrame:
    """About ``per_label`` rows of each label in ``labelled(doc_id, label)``, drawn by hash."""
    counts = {r["label"]: r["n"] for r in labelled.groupBy("label").agg(F.count("*").alias("n")).collect()}
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000))
    per_label = max(1, min(per_label, ROWS // max(1, len(counts))))
    share = F.lit(0)
    for label, n in sorted(counts.items()):
        share = F.when(F.col("label") == label, min(1_000_000, per_label * 1_000_000 // n + 1)).otherwise(share)
    return labelled.where(draw < share).limit(2 * per_label * max(1, len(counts)))


def texts_of(docs: DataFrame, labelled: DataFrame, per_label: int) -> pd.DataFrame:
    """(doc_id, text, label) of a balanced sample, bounded by ``per_label``, ``ROWS`` and ``TEXT_BYTES``."""
    drawn = balanced(labelled.where("label is not null and doc_id is not null"), per_label)
    found = docs.select("doc_id", "text").where(F.octet_length("text") <= TEXT_BYTES).join(F.broadcast(drawn), "doc_id").toPandas()
    return found.sort_values(["doc_id", "text", "label"], ignore_index=True)
