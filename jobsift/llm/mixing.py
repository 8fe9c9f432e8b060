"""Mixing of sources to target weights, in DataFrame operations only.

Each source has a target: its weight's share of the words wanted, at most ``repeats``
times what it holds; what a full source leaves is shared among the others by weight.

The documents are dealt at random into shards of bounded size, those of a source with a
small target into so few that it wants many blocks in each; otherwise rounding would
leave it out of every shard. Sources that want less than one such share of the whole
corpus have shards of their own, with smaller blocks. A shard's blocks of equal word
counts go to the sources by Sainte-Lague's rule: the next block goes to the source with
the highest quotient of its target in the shard and 1, 3, 5, ... for the blocks it has. With its quota, a source takes blocks from its documents in the
shard, in an order drawn from a seed, from the start again once all are taken.

Odd input: a null text has no words, an empty text neither, and nothing is taken from
them; a null source is a source of its own, the last; repeated rows count each; other
columns are ignored; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.ranking import running_offset
from jobsift.session import stored

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)
SHARE = 1.5
REPEATS = 2
BLOCK_WORDS = 64
#: Words in a block of the shards for small sources, which have numbers below 0.
SMALL_BLOCK_WORDS = 4
SHARD_WORDS = 400_000
#: Words that a source wants at least in each of its shards, if it has several.
SHARE_WORDS = 64 * BLOCK_WORDS
SEED = 17


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, repeats: int = REPEATS) -> DataFrame:
    """Add ``target`` to ``sources(source, source_size)``.

    Weights repeat over the sources in code-point order, null last. The sources that
    fill up are those with the least words for their weight, so one ordered pass with
    running sums finds them all.
    """
    named = sources.withColumn("last", F.col("source").isNull().cast("int"))
    ranked = running_offset(named, [], ["last", "source"], "rank")
    turn = F.pmod("rank", F.lit(len(weights))).cast("int")
    weighed = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("long"))
    weighed = weighed.withColumn("room", F.col("source_size") / F.col("weight"))
    order = ["room", "last", "source"]
    weighed = running_offset(weighed, [], order, "size_before", weight="source_size")
    weighed = running_offset(weighed, [], order, "weight_before", weight="weight")
    total = weighed.agg(F.sum("source_size").alias("all_size"), F.sum("weight").alias("all_weight"))
    level = (F.col("all_size") * share - F.col("size_before") * repeats) / (F.col("all_weight") - F.col("weight_before"))
    full = level * F.col("weight") >= F.col("source_size") * repeats
    weighed = stored(weighed.crossJoin(F.broadcast(total)).withColumn("level", level).withColumn("full", full), "source-levels")
    # Sources past the last full one share what is left at the level of the first of them.
    open_level = weighed.where("not full").agg(F.max("level").alias("open_level"))
    target = F.when(F.col("full"), F.col("source_size") * float(repeats)).otherwise(F.col("open_level") * F.col("weight"))
    return weighed.crossJoin(F.broadcast(open_level)).select("source", "source_size", target.cast("double").alias("target"))


def draw_of(seed: int = SEED, id_col: str = "doc_id", text_col: str = "text") -> Column:
    """The number that decides a row's shard and its turn there; equal rows have equal ones."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def take_documents(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as the words taken from it round to."""
    shares = mixed.groupBy("draw").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).where("taken > 0")
    found = docs.select(F.struct(*docs.columns).alias("row"), draw_of().alias("draw")).join(shares, "draw")
    times = F.round(F.col("taken") / F.col("size")).cast("int")
    return found.select("row", F.explode(F.array_repeat(F.lit(0), times))).select("row.*")


def _same(a: Column, b: Column) -> Column:
    return a.eqNullSafe(b)


def _shard(shards: int) -> Column:
    """The shard of a row with its source's ``target``: one of those next to the source's first."""
    spread = F.greatest(F.lit(1), F.least(F.lit(shards), F.floor(F.col("target") / SHARE_WORDS)))
    # Nothing is taken from rows without words, so they can go anywhere.
    spread = F.when(F.col("size") > 0, spread).otherwise(shards).cast("long")
    first = F.pmod(F.xxhash64("source"), F.lit(shards))
    small = (F.col("target") < SHARE_WORDS) & (F.col("size") > 0)
    return F.when(small, -1 - first).otherwise(F.pmod(first + F.pmod(F.xxhash64("draw"), spread), F.lit(shards)))


def _block_words() -> Column:
    return F.when(F.col("shard") < 0, F.lit(SMALL_BLOCK_WORDS)).otherwise(F.lit(BLOCK_WORDS))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = WEIGHTS,
    share: float = SHARE,
    repeats: int = REPEATS,
    seed: int = SEED,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """(doc_id, size, source_size, target, taken, draw) of every row.

    ``taken`` counts repeats; ``draw`` is ``draw_of`` the row.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    rows = stored(
        docs.select(
            F.col(id_col).cast("long").alias("doc_id"),
            F.col(source_col).cast("string").alias("source"),
            size.alias("size"),
            draw_of(seed, id_col, text_col).alias("draw"),
        ),
        "document-sizes",
    )
    targets = stored(source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, repeats), "source-targets")
    words = rows.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    shards = max(1, -(-words // SHARD_WORDS))
    dealt = rows.join(targets.withColumnRenamed("source", "of"), _same(F.col("source"), F.col("of"))).drop("of")
    dealt = dealt.withColumn("shard", _shard(shards))

    held = dealt.groupBy("shard", "source", "source_size", "target").agg(F.sum("size").alias("held")).where("held > 0")
    wanted = held.select("shard", "source", "held", (F.col("held") * F.col("target") / F.col("source_size")).alias("wanted"))
    seats = wanted.groupBy("shard").agg(F.sum(F.col("wanted").cast("decimal(24,6)")).alias("words"))
    seats = seats.select("shard", F.round(F.col("words") / _block_words()).alias("seats"))
    most = F.ceil(F.col("held") * repeats / _block_words())
    quotients = wanted.withColumn("block", F.explode(F.sequence(F.lit(1).cast("long"), most))).withColumn(
        "quotient", F.col("wanted") / (2 * F.col("block") - 1)
    )
    highest = Window.partitionBy("shard").orderBy(F.desc("quotient"), "source", "block")
    quotas = (
        quotients.withColumn("place", F.row_number().over(highest))
        .join(seats, "shard")
        .where("place <= seats")
        .groupBy("shard", "source")
        .agg(F.count("*").alias("quota"), F.first("held").alias("held"))
        .select(F.col("shard").alias("in_shard"), F.col("source").alias("of"), "held", "quota")
    )
    taken_words = F.least(F.coalesce(F.col("quota") * _block_words(), F.lit(0)), F.col("held") * repeats)
    drawn = Window.partitionBy("shard", "source").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.withColumn("before", F.coalesce(F.sum("size").over(drawn), F.lit(0)))
    chosen = before.join(quotas, (F.col("shard") == F.col("in_shard")) & _same(F.col("source"), F.col("of")), "left").drop("of")
    chosen = chosen.withColumn("words", F.coalesce(taken_words, F.lit(0)))
    rounds = F.when(F.col("held") > 0, F.floor(F.col("words") / F.col("held"))).otherwise(0)
    rest = F.col("words") - rounds * F.coalesce("held", F.lit(0))
    taken = rounds * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before")))
    return chosen.withColumn("taken", taken.cast("long")).select("doc_id", "size", "source_size", "target", "taken", "draw")
