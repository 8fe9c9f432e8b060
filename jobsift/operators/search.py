"""Free-text search over postings, with or without Vietnamese accents.

``write_index`` reads the postings once and writes two tables: ``entries``, one row for
each word of each posting, in files by the word's hash and sorted by word, and
``totals``, one row with the number of postings and their mean length. ``search``
answers any number of queries from these two alone. It reads only the files of the
queries' own words, and of those mostly the pages that hold them.

Postings are ranked by BM25. Words are compared without case and accents.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from jobsift.operators.related import _best
from jobsift.session import discard, stored

#: Folders that the entries are dealt to by the hash of their word.
WORD_BUCKETS = 64

#: Entries that one task sorts, about 150 bytes each.
SORTED_AT_ONCE = 500_000

#: BM25's saturation of repeated words and its weight of a posting's length.
K1 = 1.2
B = 0.75

ENTRY = "word string, posting_url string, times bigint, length bigint, bucket int"
TOTALS = "postings bigint, mean_length double"


def _decomposed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFD", t.lower()))


# Spark has no Unicode decomposition. Non-deterministic keeps the call in its own projection.
decomposed = F.pandas_udf(_decomposed, T.StringType()).asNondeterministic()


def plain_words(text: Column) -> Column:
    """Runs of letters and decimal digits, lower-cased, without accents; 'đ' counts as 'd'."""
    bare = F.translate(F.regexp_replace(decomposed(text), r"\p{M}+", ""), "đ", "d")
    return F.regexp_extract_all(bare, F.lit(r"[\p{L}\p{Nd}]+"), 0)


def _bucket(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_BUCKETS)).cast("int")


def word_counts(postings: DataFrame) -> DataFrame:
    """(posting_url, length, counts) from each posting's ``words``: how many they are, and each different word with its times.

    A posting's words are counted in its own row, so they need no shuffle and no table of all words in memory.
    """
    words = postings.select("posting_url", F.sort_array("words").alias("words"))
    # Equal words are neighbours now; starts are the places where another one begins.
    starts = F.array_compact(F.transform("words", lambda word, i: F.when(~word.eqNullSafe(F.get("words", i - 1)), i)))

    def count(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("starts", i + 1), F.size("words"))
        return F.struct(F.get("words", start).alias("word"), (end - start).cast("long").alias("times"))

    return words.withColumn("starts", starts).select("posting_url", F.size("words").cast("long").alias("length"), F.transform("starts", count).alias("counts"))


def write_index(postings: DataFrame, folder: str) -> None:
    """Index ``postings`` (posting_url unique, record) into ``folder``: the address and all values of the record.

    A line break stands between values, so no word spans two. A posting without a record
    is found by its address.
    """
    values = F.coalesce(F.map_values("record"), F.array().cast("array<string>"))
    text = F.array_join(F.concat(F.array("posting_url"), values), "\n")
    words = postings.select("posting_url", plain_words(text).alias("words"))
    counted = stored(word_counts(words), "posting-words")  # dealing into ranges reads its rows twice
    each = counted.select("posting_url", "length", F.inline("counts"))
    entries = each.select("word", "posting_url", "length", "times", _bucket(F.col("word")).alias("bucket"))
    parts = -(-(counted.agg(F.sum(F.size("counts"))).first()[0] or 1) // SORTED_AT_ONCE)
    # Ranges split the entries of a very common word over several files.
    dealt = entries.repartitionByRange(parts, "bucket", "word", "posting_url").sortWithinPartitions("bucket", "word")
    dealt.write.partitionBy("bucket").parquet(f"{folder}/entries")
    discard(counted)
    spark = postings.sparkSession
    number = postings.agg(F.count("*").alias("postings"))
    length = _entries(spark, folder).agg(F.sum("times").alias("words"))
    totals = number.crossJoin(length).select("postings", F.try_divide("words", "postings").alias("mean_length"))
    totals.write.parquet(f"{folder}/totals")


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(ENTRY).parquet(f"{folder}/entries")


def search(spark: SparkSession, folder: str, queries: Sequence[str], k: int = 10) -> DataFrame:
    """(query, rank, posting_url, score): the ``k`` best postings that hold a word of each query.

    Equal scores go by posting_url. A query given twice is answered once; one without
    words, or whose words no posting holds, has no rows.
    """
    given = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    words = given.select("query", plain_words(F.col("query")).alias("words")).select("query", F.explode(F.array_distinct("words")).alias("word"))
    # The caller's own queries, so as few as they typed.
    asked = words.withColumn("bucket", _bucket(F.col("word"))).collect()
    wanted = F.col("bucket").isin(sorted({r["bucket"] for r in asked})) & F.col("word").isin(sorted({r["word"] for r in asked}))
    found = _entries(spark, folder).where(wanted).drop("bucket")
    held = found.groupBy("word").agg(F.count("*").alias("held"))
    totals = F.broadcast(spark.read.schema(TOTALS).parquet(f"{folder}/totals"))
    rarity = F.log1p((F.col("postings") - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weights = held.crossJoin(totals).select("word", "mean_length", rarity.alias("rarity"))
    pairs = spark.createDataFrame([(r["query"], r["word"]) for r in asked], "query string, word string")
    damped = F.col("times") + K1 * (1 - B) + K1 * B * F.col("length") / F.col("mean_length")
    part = F.col("rarity") * (K1 + 1) * F.col("times") / damped
    # One row for each word of a query, so both lists are as short as the queries.
    scored = found.join(F.broadcast(pairs.join(weights, "word")), "word").groupBy("query", "posting_url").agg(F.round(F.sum(part), 6).alias("score"))
    return _best(scored, "query", [F.desc("score"), F.col("posting_url")], k, "rank").select("query", "rank", "posting_url", "score")
