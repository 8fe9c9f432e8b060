"""Related postings: for each posting the others with the most alike descriptions.

Descriptions are vectors of word counts times the words' rarity, compared by cosine.
Postings with equal words are one vector, so copies cost nothing extra.

Comparing all pairs is out of reach, and so is every pair that shares a word. Candidates
come from champion lists: of each word, the vectors in which it weighs most. A posting
meets the champions of all its words and adds up what they share, which bounds the
similarity from below; the best of these sums are then compared exactly. The work grows
with the number of words, not with its square, and goes ahead in portions of the postings,
so that the space for sums and compared vectors is that of one portion. A word that stands in no more vectors than
its list is long loses nothing, and no posting gets fewer recommendations than a
comparison of all pairs would give it, as long as the lists hold more than it asks for.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.postings import description_words
from jobsift.session import discard, release_shuffles, stored

#: Vectors in a word's champion list, and candidates of each vector that are compared exactly.
CHAMPIONS = 50
COMPARED = 20
#: Vectors whose candidates are looked for at a time.
PORTION = 20_000


def _best(df: DataFrame, by: str, order: list[Column], k: int, out: str = "_place") -> DataFrame:
    """The first ``k`` rows of each ``by``; Spark drops the others before it shuffles."""
    place = F.row_number().over(Window.partitionBy(by).orderBy(*order))
    return df.withColumn(out, place).where(F.col(out) <= k)


def word_vectors(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, entries) of the postings with words: (posting_url, node) and (node, word, weight).

    A node stands for all postings with the same words. Its weights have a length of one;
    words that every posting holds weigh nothing. Nodes and words are hashes.
    """
    words = description_words(postings).where(F.size("words") > 0)
    node = F.xxhash64(F.array_sort("words"))
    keyed = stored(words.select("posting_url", "words", node.alias("node")), "posting-words")
    nodes = keyed.groupBy("node").agg(F.first("words").alias("words"), F.count("*").alias("copies"))
    each = nodes.select("node", "copies", F.explode("words").alias("word"))
    counted = each.groupBy("node", "copies", F.xxhash64("word").alias("word")).agg(F.count("*").alias("times"))
    held = counted.groupBy("word").agg(F.sum("copies").alias("held"))
    total = keyed.agg(F.count("*").alias("n"))
    raw = counted.join(held, "word").crossJoin(F.broadcast(total)).where("held < n")
    raw = raw.select("node", "word", (F.col("times") * F.log(F.col("n") / F.col("held"))).alias("raw"))
    norms = raw.groupBy("node").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return keyed.select("posting_url", "node"), raw.join(norms, "node").select("node", "word", (F.col("raw") / F.col("norm")).alias("weight"))


def similar_nodes(entries: DataFrame, champions: int, compared: int) -> DataFrame:
    """(node, other, similarity) of each node's best candidates; stored."""
    others = entries.select(F.col("node").alias("other"), "word", F.col("weight").cast("float").alias("other_weight"))
    best = _best(others, "word", [F.desc("other_weight"), F.col("other")], champions)
    lists = stored(best.groupBy("word").agg(F.collect_list(F.struct("other", "other_weight")).alias("l")).select("word", "l.other", "l.other_weight"), "champions")
    vectors = stored(entries.groupBy("node").agg(F.map_from_entries(F.collect_list(F.struct("word", "weight"))).alias("vector")), "word-vectors")
    other_vectors = vectors.select(F.col("node").alias("other"), F.col("vector").alias("other_vector"))
    shared = F.aggregate(
        F.map_entries("vector"), F.lit(0.0), lambda total, e: total + e["value"] * F.coalesce(F.col("other_vector")[e["key"]], F.lit(0.0))
    )
    portions = -(-vectors.count() // PORTION)
    found = []
    for portion in range(portions):
        part = F.pmod(F.xxhash64("node"), F.lit(portions)) == portion
        # Lists travel whole to the task of their node, which adds up what they share.
        met = entries.where(part).join(lists, "word").select("node", "weight", "other", "other_weight").repartition("node")
        each = met.select("node", "weight", F.inline(F.arrays_zip("other", "other_weight"))).where("node <> other")
        sums = each.groupBy("node", "other").agg(F.sum(F.col("weight") * F.col("other_weight")).alias("least"))
        candidates = _best(sums, "node", [F.desc("least"), F.col("other")], compared).select("node", "other")
        both = candidates.join(other_vectors, "other").join(vectors.where(part), "node")
        found.append(stored(both.select("node", "other", shared.alias("similarity")), "similar-vectors"))
        release_shuffles(entries.sparkSession)
    discard(lists, vectors)
    return reduce(DataFrame.unionByName, found) if found else entries.select("node", F.col("node").alias("other"), F.col("weight").alias("similarity"))


def related_postings(postings: DataFrame, k: int = 5, champions: int = CHAMPIONS, compared: int = COMPARED) -> DataFrame:
    """(posting_url, rank, related_url, similarity): up to ``k`` others for each posting, similarity above 0.

    A posting without words, or with only words that all others hold, has none.
    """
    members, entries = word_vectors(postings)
    entries = stored(entries, "posting-vectors")
    # A posting may be among the first of its own node, so one more than k is kept.
    firsts = _best(members, "node", [F.col("posting_url")], k + 1).withColumnRenamed("posting_url", "related_url").drop("_place")
    pairs = similar_nodes(entries, champions, compared).join(firsts.withColumnRenamed("node", "other"), "other")
    copies = firsts.join(entries.select("node").distinct(), "node").withColumn("similarity", F.lit(1.0))
    order = [F.desc("similarity"), F.col("related_url")]
    offered = _best(pairs.select("node", "similarity", "related_url").unionByName(copies.select("node", "similarity", "related_url")), "node", order, k + 1)
    found = members.join(offered.drop("_place"), "node").where("posting_url <> related_url")
    found = stored(_best(found, "posting_url", order, k, "rank").select("posting_url", "rank", "related_url", "similarity"), "related-postings")
    discard(entries)
    return found
