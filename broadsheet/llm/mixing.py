"""Mixing text sources to target weights by a low-discrepancy schedule of equal blocks.

Each source's documents are laid out in a shuffled order as one line of words and cut into
blocks of nearly equal length. The schedule is a sequence of slots: slot i takes the point
frac(i * golden ratio) in the unit interval, which the cumulative weights map to a source,
so every stretch of the schedule holds the sources near their weights. The k-th slot of a
source takes its k-th block, going round again for sources that repeat. All steps are
DataFrame operations, and ranks and running sums are taken within small chunks first, so
no source or schedule passes through one task. Tables that grow with the texts are joined by
merging: their runs of numbers pack so well that Spark would take them for small and broadcast
them, which fills the driver's memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from broadsheet.llm.storage import stored
from broadsheet.sources.tables import read_source

WORD = r"[^\x20\x09-\x0D]+"
GOLDEN = 0.6180339887498949
#: Slots per chunk of the schedule, and the parts that a source's documents are ranked in.
CHUNK, PARTS = 4096, 1024
#: Cells of the unit interval that match schedule points to the sources' intervals.
CELLS = 1024
BLOCK_WORDS = 256


def word_count(text: Column) -> Column:
    """Number of words (runs of characters other than white space); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, source: str, cycle: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources`` with a ``weight``: the cycle's values dealt to the sources in code-point order, null last."""
    rank = F.row_number().over(W.orderBy(F.col(source).asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, cycle)), rank % len(cycle) + 1))


def word_targets(sources: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Add ``target``, each source's share of all words by ``weight``, to (``source_size``, ``weight``) rows.

    No target exceeds ``most_repeats`` times its source's size; what is above is shared
    again by weight among the others until none is above. Sources are met in the order in
    which a rising common level (words per weight) fills them, so one pass finds the level
    at which the targets add up. The table has one row per source.
    """
    cap = F.col("source_size") * most_repeats
    order = W.orderBy(cap / F.col("weight"), "source_id")
    before = order.rowsBetween(W.unboundedPreceding, -1)
    everything = W.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(cap).over(before), F.lit(0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    levels = sources.withColumn("__level", level).withColumn(
        "__fits", F.when(F.col("__level") * F.col("weight") <= cap, F.struct(cap / F.col("weight"), "source_id", "__level")))
    found = F.coalesce(F.min("__fits").over(everything)["__level"], F.lit(0.0))
    return levels.withColumn("target", F.least(cap.cast("double"), found * F.col("weight"))).drop("__level", "__fits")


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: (``slot``, ``source_id``, ``rank``) with ``slots`` slots for each source.

    ``rank`` numbers a source's slots from 0 in schedule order. Rounding can leave a
    source a few slots short at the end of the sequence; these follow as its last ones.
    """
    total = F.sum("slots").over(W.partitionBy())
    upto = F.sum("slots").over(W.orderBy("source_id"))
    bounds = sources.filter("slots > 0").select(
        "source_id", "slots", total.alias("total"), ((upto - F.col("slots")) / total).alias("low"), (upto / total).alias("high"))
    last = F.least(F.floor(F.col("high") * CELLS), F.lit(CELLS - 1))
    cells = bounds.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") * CELLS), last)))
    chunk = (bounds.agg(F.max("total").alias("total")).filter("total > 0")
             .select("total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / CHUNK))).alias("chunk"))
             .repartition("chunk"))
    slots = chunk.select("chunk", F.explode(F.sequence(
        F.col("chunk") * CHUNK, F.least((F.col("chunk") + 1) * CHUNK, F.col("total")) - 1)).alias("slot"))
    # The product is split so that its fractional part keeps its digits for any slot number.
    high = F.floor(F.col("slot") / (1 << 20))
    point = (high * ((GOLDEN * (1 << 20)) % 1.0)) % 1.0 + (F.col("slot") % (1 << 20)) * GOLDEN
    points = slots.withColumn("point", point % 1.0).withColumn("cell", F.floor(F.col("point") * CELLS))
    drawn = points.join(F.broadcast(cells), "cell").filter("point >= low and point < high").select("slot", "chunk", "source_id", "slots")
    counts = drawn.groupBy("source_id", "slots", "chunk").count()
    running = W.partitionBy("source_id").orderBy("chunk").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select("source_id", "chunk", F.coalesce(F.sum("count").over(running), F.lit(0)).alias("before"))
    in_chunk = F.row_number().over(W.partitionBy("source_id", "chunk").orderBy("slot")) - 1
    ranked = (drawn.withColumn("place", in_chunk).join(starts.hint("merge"), ["source_id", "chunk"])
              .select("slot", "source_id", (F.col("before") + F.col("place")).cast("long").alias("rank"), "slots")
              .filter("rank < slots"))
    short = (bounds.join(counts.groupBy("source_id").agg(F.sum("count").alias("have")), "source_id", "left")
             .withColumn("have", F.coalesce("have", F.lit(0))).filter("have < slots")
             .withColumn("rank", F.explode(F.sequence("have", F.col("slots") - 1))))
    late = short.select((F.col("total") + F.col("rank")).alias("slot"), "source_id", "rank")
    return ranked.drop("slots").unionByName(late)


def mix(docs: DataFrame, text: str = "text", source: str = "source", key: str = "doc_id",
        cycle: tuple[int, ...] = (1, 2, 3), most_repeats: int = 3, block_words: int = BLOCK_WORDS,
        seed: int = 1) -> DataFrame:
    """How much of each document the mix takes: (``key``, size, source_size, target, taken).

    Sizes are in words. ``taken`` counts repeats and is at most ``most_repeats`` times the
    size; over a source it adds up to the target. The shuffle depends on key and seed
    only, so reruns agree. A null source is a source of its own; a null or empty text has
    size 0 and takes nothing; repeated rows are documents of their own.
    """
    rows = docs.select(F.col(key).alias("key"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sizes = stored(rows.withColumn("place", F.xxhash64("key", F.lit(seed))).withColumn(
        "row", F.monotonically_increasing_id()), "mix-sizes")

    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = cycled_weights(totals, "source", cycle).withColumn(
        "source_id", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())))
    targets = word_targets(named, most_repeats)
    blocks = F.greatest(F.lit(1), F.round(F.col("source_size") / block_words)).cast("long")
    targets = stored(targets.withColumn("blocks", blocks).withColumn(
        "slots", F.when(F.col("source_size") > 0, F.least(
            F.ceil(F.col("target") * F.col("blocks") / F.col("source_size") - 1e-9),
            F.col("blocks") * most_repeats)).otherwise(0)), "mix-targets")

    placed = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
    part = F.pmod(F.col("place"), F.lit(PARTS))
    lined = placed.filter("size > 0").withColumn("part", part)
    sums = lined.groupBy("source_id", "part").agg(F.sum("size").alias("words"))
    earlier = W.partitionBy("source_id").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    starts = sums.select("source_id", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inner = W.partitionBy("source_id", "part").orderBy("place", "key", "size", "row").rowsBetween(W.unboundedPreceding, 0)
    lined = (lined.withColumn("end", F.sum("size").over(inner)).join(starts.hint("merge"), ["source_id", "part"])
             .withColumn("end", F.col("before") + F.col("end")).withColumn("start", F.col("end") - F.col("size")))

    # Block b of a source covers its words from edge(b) to edge(b + 1).
    def edge(b: Column) -> Column:
        return F.ceil(b * F.col("source_size") / F.col("blocks")).cast("long")

    def block_of(word: Column) -> Column:
        return F.floor(word * F.col("blocks") / F.col("source_size"))

    pieces = lined.withColumn("block", F.explode(F.sequence(block_of(F.col("start")), block_of(F.col("end") - 1))))
    pieces = pieces.select("row", "source_id", "block", F.greatest("start", edge(F.col("block"))).alias("low"),
                           F.least("end", edge(F.col("block") + 1)).alias("high"))
    slots = schedule(targets).join(targets.select("source_id", "blocks", "source_size", "target"), "source_id")
    round_ = F.floor(F.col("rank") / F.col("blocks"))
    slots = slots.select("source_id", (F.col("rank") % F.col("blocks")).alias("block"),
                         (F.round("target") - round_ * F.col("source_size")).cast("long").alias("stop"))
    taken = (pieces.join(slots.hint("merge"), ["source_id", "block"])
             .groupBy("row").agg(F.sum(F.greatest(F.lit(0), F.least("high", "stop") - F.col("low"))).alias("taken")))
    return placed.join(taken.hint("merge"), "row", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, its source's words and target, and the words that the mix takes from it."""
    return mix(read_source(spark, tables_dir, "documents"))
