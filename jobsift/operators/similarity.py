"""Near-duplicate postings: exact Jaccard similarity join and duplicate clusters.

A description becomes the set of its 3-word shingles. Pairs with Jaccard
similarity >= t are found exactly with prefix filtering: order every set's
shingles by global document frequency (rarest first); two sets with
similarity >= t must share a shingle among the first ``|x| - ceil(t|x|) + 1``
of each. Candidate pairs come from an equi-join on those prefix shingles and
are verified with exact integer arithmetic, so nothing is sampled or capped.

Postings with identical shingle sets are collapsed to one set node before the
join, so a large group of exact copies adds no candidates; its member pairs
(similarity 1) are produced by a join on the set key. Clusters are connected
components of the similarity graph over set nodes; its edges are stored once.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.components import connected_components
from jobsift.operators.postings import description_words
from jobsift.session import ensure_checkpoint_dir, stored

SHINGLE_WORDS = 3
THRESHOLD = 0.8


def shingle_sets(postings: DataFrame) -> DataFrame:
    """(posting_url, shingles): distinct 3-word shingles of the description."""
    words = description_words(postings)
    grams = NGram(n=SHINGLE_WORDS, inputCol="words", outputCol="grams").transform(words)
    return grams.select("posting_url", F.array_distinct("grams").alias("shingles")).where(F.size("shingles") > 0)


def set_nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Collapse identical shingle sets.

    Returns (members, nodes): members(posting_url, set_key) and
    nodes(set_key, shingles, n, rep, n_members) where rep is the smallest
    member posting_url.
    """
    # Written once to the checkpoint folder: members, token frequencies and both
    # sides of the verification all read these sets.
    ensure_checkpoint_dir(sets.sparkSession)
    keyed = (
        sets.withColumn("_sorted", F.array_sort("shingles"))
        .withColumn("set_key", F.sha2(F.array_join("_sorted", "\u0001"), 256))
        .select("posting_url", "set_key", "_sorted")
        .checkpoint()
    )
    members = keyed.select("posting_url", "set_key")
    nodes = keyed.groupBy("set_key").agg(
        F.first("_sorted").alias("shingles"),
        F.min("posting_url").alias("rep"),
        F.count("*").alias("n_members"),
    ).withColumn("n", F.size("shingles"))
    return members, nodes


def similar_set_pairs(nodes: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(key_a, key_b, similarity) for distinct set nodes with Jaccard >= threshold."""
    t = Fraction(threshold).limit_denominator(10_000)
    num, den = t.numerator, t.denominator
    tokens = nodes.select("set_key", "n", F.explode("shingles").alias("token"))
    freq = tokens.groupBy("token").agg(F.count("*").alias("df"))
    ranked = tokens.join(freq, "token").withColumn("_h", F.xxhash64("token"))
    # ceil(t * n) with integers only, so the prefix is never one short.
    min_overlap = ((F.col("n") * num + (den - 1)) / den).cast("long")
    prefix_len = F.col("n") - min_overlap + 1
    by_doc = ranked.groupBy("set_key", "n").agg(
        F.array_sort(F.collect_list(F.struct("df", "_h", "token"))).alias("ordered")
    )
    prefixes = by_doc.select(
        "set_key", "n", F.explode(F.slice("ordered", 1, prefix_len)).alias("p")
    ).select("set_key", "n", F.col("p.token").alias("token"))
    a = prefixes.select(F.col("set_key").alias("key_a"), F.col("n").alias("n_a"), "token")
    b = prefixes.select(F.col("set_key").alias("key_b"), F.col("n").alias("n_b"), "token")
    length_ok = (F.col("n_b") * den >= F.col("n_a") * num) & (F.col("n_a") * den >= F.col("n_b") * num)
    candidates = a.join(b, "token").where((F.col("key_a") < F.col("key_b")) & length_ok).select("key_a", "key_b").distinct()
    sets_a = nodes.select(F.col("set_key").alias("key_a"), F.col("shingles").alias("s_a"))
    sets_b = nodes.select(F.col("set_key").alias("key_b"), F.col("shingles").alias("s_b"))
    inter = F.size(F.array_intersect("s_a", "s_b")).cast("long")
    union = (F.size("s_a") + F.size("s_b")).cast("long") - inter
    return (
        candidates.join(sets_a, "key_a")
        .join(sets_b, "key_b")
        .select("key_a", "key_b", inter.alias("inter"), union.alias("union"))
        .where(F.col("inter") * den >= F.col("union") * num)
        .select("key_a", "key_b", (F.col("inter") / F.col("union")).cast("double").alias("similarity"))
    )


def near_duplicate_pairs(postings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(posting_a, posting_b, similarity) for postings with Jaccard >= threshold."""
    members, nodes = set_nodes(shingle_sets(postings))
    ma = members.select(F.col("posting_url").alias("posting_a"), F.col("set_key").alias("key_a"))
    mb = members.select(F.col("posting_url").alias("posting_b"), F.col("set_key").alias("key_b"))
    same = (
        ma.join(mb, ma["key_a"] == mb["key_b"])
        .where(F.col("posting_a") < F.col("posting_b"))
        .select("posting_a", "posting_b", F.lit(1.0).alias("similarity"))
    )
    pairs = similar_set_pairs(nodes, threshold)
    across = pairs.join(ma, "key_a").join(mb, "key_b").select(
        F.least("posting_a", "posting_b").alias("posting_a"),
        F.greatest("posting_a", "posting_b").alias("posting_b"),
        "similarity",
    )
    return same.unionByName(across)


def connected_labels(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, label): the smallest node id of each node's connected component.

    ``edges(src, dst)`` is undirected and ``nodes(node)`` lists every node; one
    without an edge is its own component.
    """
    found = connected_components(edges.select("src", "dst"))
    return nodes.join(found, "node", "left").select("node", F.coalesce("component", "node").alias("label"))


def duplicate_clusters(postings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(posting_url, cluster, cluster_size) for postings with at least one edge."""
    members, nodes = set_nodes(shingle_sets(postings))
    pairs = similar_set_pairs(nodes, threshold)
    edges = stored(pairs.select(F.col("key_a").alias("src"), F.col("key_b").alias("dst")), "similar-sets")
    in_edge = edges.select(F.col("src").alias("set_key")).unionByName(edges.select(F.col("dst").alias("set_key")))
    linked = nodes.join(in_edge.distinct(), "set_key", "left_semi").select("set_key").unionByName(
        nodes.where(F.col("n_members") > 1).select("set_key")
    ).distinct()
    labels = connected_labels(edges, linked.select(F.col("set_key").alias("node")))
    components = labels.join(nodes.select(F.col("set_key").alias("node"), "rep", "n_members"), "node")
    clusters = components.groupBy("label").agg(
        F.min("rep").alias("cluster"), F.sum("n_members").cast("long").alias("cluster_size")
    )
    return (
        members.join(labels.select(F.col("node").alias("set_key"), "label"), "set_key")
        .join(clusters, "label")
        .select("posting_url", "cluster", "cluster_size")
    )
