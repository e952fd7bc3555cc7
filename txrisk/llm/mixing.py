"""Mixing the sources of a corpus to target weights.

The share of each source is fixed in words. Every source is cut into blocks by
a seeded permutation of its documents; whole passes over the source and then
blocks of one more pass fill its target. The drawn blocks of all sources are
divided among output shards by a splitting tree: at each node half of the
blocks, drawn without replacement, goes left, so the numbers of blocks by
source follow the multivariate hypergeometric distribution and add up exactly.
Documents are shuffled within their shard.

Only one row per source and per block is ever gathered; documents find their
own fate from their key, so nothing is shuffled by source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.llm.words import WORD
from txrisk.session import stored

KEY_BITS = 53
BLOCKS = 2 ** (63 - KEY_BITS)
LEVELS = 5


def key_of(doc_id: Column, text: Column, seed: int) -> Column:
    """The place of a document in its source's permutation, from 0 to 2^63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id, text), 1)


def block_of(key: Column) -> Column:
    """The block of a key: one of ``BLOCKS`` equal steps of the range of keys, in order."""
    return F.shiftright(key, KEY_BITS).cast("int")


def targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, repeats: float) -> DataFrame:
    """``target`` words for each row ``(source, source_size)``.

    The sources in code point order, null last, take ``weights`` in turn and
    share ``volume`` times all words. No target exceeds ``repeats`` times its
    source; what is above goes to the others by weight. The level at which
    this settles is found by filling the sources in order of size by weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(order) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    filled = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").isNull(), "source")
    before, after = (filled.rowsBetween(Window.unboundedPreceding, -1),
                     filled.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy())
    level = (volume * total - repeats * F.coalesce(F.sum("source_size").over(before), F.lit(0))) \
        / F.sum("weight").over(after)
    capped = weighed.withColumn("level", level)
    # the first source that its share does not fill sets the level of all later ones
    free = F.when(F.col("level") * F.col("weight") <= repeats * F.col("source_size"), F.col("level"))
    settled = F.first(free, ignorenulls=True).over(filled.rowsBetween(Window.unboundedPreceding, 0))
    return capped.select("source", "source_size", F.coalesce(
        settled * F.col("weight"), repeats * F.col("source_size")).cast("double").alias("target"))


def plan_mix(sized: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5,
             repeats: float = 2.0) -> DataFrame:
    """One row per source: its target and the keys that one more pass takes.

    ``sized`` has ``source``, ``size`` and ``key``. A document is taken
    ``passes`` times, and once more if its key is at most ``last_key`` or equal
    to ``extra_key``, the document whose size best closes the remaining gap.
    """
    blocks = sized.groupBy("source", block_of(F.col("key")).alias("block")).agg(F.sum("size").alias("words"))
    sources = targets(blocks.groupBy("source").agg(F.sum("words").alias("source_size")), weights, volume, repeats)
    sources = sources.withColumn("passes", F.when(
        F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"))
    sources = stored(sources.withColumn(
        "rest", F.col("target") - F.col("passes") * F.col("source_size")), "mixing")
    order = Window.partitionBy("source").orderBy("block")
    edge = (blocks.withColumn("before", F.sum("words").over(order) - F.col("words"))
            .join(sources.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .filter((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("words")))
            .select("s", "block", (F.col("rest") - F.col("before")).alias("room")))
    within = Window.partitionBy("source").orderBy("key").rangeBetween(Window.unboundedPreceding, 0)
    cut = (sized.join(edge, F.col("source").eqNullSafe(F.col("s")) & (block_of(F.col("key")) == F.col("block")))
           .withColumn("used", F.sum("size").over(within))
           .groupBy("s", "block", "room")
           .agg(F.max(F.when(F.col("used") <= F.col("room"), F.struct("key", "used"))).alias("last"))
           .select("s",
                   F.coalesce("last.key", F.shiftleft(F.col("block").cast("long"), KEY_BITS) - 1)
                   .alias("last_key"),
                   (F.col("room") - F.coalesce("last.used", F.lit(0))).alias("gap")))
    cut = stored(cut, "mixing")
    fit = F.abs(F.col("size") - F.col("gap"))
    extra = (sized.join(cut, F.col("source").eqNullSafe(F.col("s")))
             .filter((F.col("key") > F.col("last_key")) & (fit < F.col("gap")))
             .groupBy("s").agg(F.min(F.struct(fit.alias("fit"), "key"))["key"].alias("extra_key")))
    chosen = cut.join(extra.withColumnRenamed("s", "e"), F.col("s").eqNullSafe(F.col("e")), "left")
    return sources.join(chosen, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "passes", "last_key", "extra_key")


def copies(plan_key: Column) -> Column:
    """How many times the mix takes a document, from its source's row of the plan."""
    more = (plan_key <= F.col("last_key")) | plan_key.eqNullSafe(F.col("extra_key"))
    return F.col("passes") + F.coalesce(more, F.lit(False)).cast("int")


def split_among_shards(drawn: DataFrame, levels: int, seed: int) -> DataFrame:
    """Divide the drawn blocks ``(source, block, copy)`` among ``2 ** levels`` shards.

    Ranking the blocks of a node by a seeded hash and sending the first half
    left is a draw without replacement, so quotas by source stay exact.
    """
    tree = drawn.withColumn("shard", F.lit(0))
    for level in range(levels):
        node = Window.partitionBy("shard")
        order = node.orderBy(F.xxhash64(F.lit(seed), F.lit(level), "source", "block", "copy"), "source", "block", "copy")
        right = (F.row_number().over(order) * 2 > F.count("*").over(node) + 1).cast("int")
        tree = tree.withColumn("shard", F.col("shard") * 2 + right)
    return tree


def sized_documents(docs: DataFrame, seed: int) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and permutation ``key`` of each document."""
    return docs.select("doc_id", "source",
                       F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       key_of(F.col("doc_id"), F.col("text"), seed).alias("key"))


def mix_report(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5,
               repeats: float = 2.0, levels: int = LEVELS, seed: int = 1) -> DataFrame:
    """What the mix takes of each document, and the shards its copies go to.

    Returns ``doc_id, size, source_size, target, taken, shards``. Null and
    empty texts have size 0; a null source is a source of its own, last in
    order. Repeated rows of one document share its fate. No rows give no rows.
    """
    sized = stored(sized_documents(docs, seed), "mixing")
    plan = stored(plan_mix(sized, weights, volume, repeats), "mixing")
    taken = _with_plan(sized, plan)
    shards = split_among_shards(_drawn(taken), levels, seed).groupBy("source", "block").agg(
        F.map_from_entries(F.collect_list(F.struct("copy", "shard"))).alias("shard_of"))
    shards = shards.select(F.col("source").alias("b_source"), F.col("block").alias("b_block"), "shard_of")
    placed = taken.join(shards, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("block") == F.col("b_block")),
                        "left")
    return placed.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("n_copies")).alias("taken"),
        F.when(F.col("n_copies") > 0, F.transform(F.sequence(F.lit(1), "n_copies"), lambda c: F.col("shard_of")[c]))
        .otherwise(F.array().cast("array<int>")).alias("shards"))


def _with_plan(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    plan = plan.withColumnRenamed("source", "plan_source")
    return (keyed.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).drop("plan_source")
            .withColumns({"n_copies": copies(F.col("key")), "block": block_of(F.col("key"))}))


def _drawn(taken: DataFrame) -> DataFrame:
    """The blocks that hold a taken document, once per copy."""
    return taken.filter("n_copies > 0").select(
        "source", "block", F.explode(F.sequence(F.lit(1), "n_copies")).alias("copy")).distinct()


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), volume: float = 1.5,
                  repeats: float = 2.0, levels: int = LEVELS, seed: int = 1) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    Keeps the columns of ``docs`` whatever their names. Rows of a shard lie
    together, in up to 16 partitions, and are shuffled within each.
    """
    sized = stored(sized_documents(docs, seed), "mixing")
    plan = stored(plan_mix(sized, weights, volume, repeats), "mixing")
    shards = stored(split_among_shards(_drawn(_with_plan(sized, plan)), levels, seed).select(
        F.col("source").alias("b_source"), F.col("block").alias("b_block"), F.col("copy").alias("b_copy"), "shard"),
        "mixing")
    rows = docs.select("source", key_of(F.col("doc_id"), F.col("text"), seed).alias("key"),
                       F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    taken = _with_plan(rows, plan).filter("n_copies > 0").select(
        "source", "block", "key", F.explode(F.sequence(F.lit(1), "n_copies")).alias("copy"), "row")
    placed = taken.join(shards, F.col("source").eqNullSafe(F.col("b_source")) & (F.col("block") == F.col("b_block"))
                        & (F.col("copy") == F.col("b_copy")))
    order = F.xxhash64(F.lit(seed), "key", "copy")
    return (placed.withColumn("order", order).repartition("shard", F.pmod("order", F.lit(16)))
            .sortWithinPartitions("shard", "order").select("row.*"))
