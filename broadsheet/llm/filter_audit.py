"""What each filter of a cleaning pipeline removes, in every order in which the filters can stand.

Each filter has a table of the ids that fail it. Which documents are left after some filters
depends on which filters these are, not on their order, so one bit for each set of filters
tells whether a document survives it. The documents are split by one failing-id table after
the other: a left-semi join finds those that fail and clears the bits of all sets with that
filter, a left-anti join finds those that pass. The counts of every order follow from how many
documents of each part and label have the same bits.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from broadsheet.llm.mixing import WORD
from broadsheet.llm.storage import stored
from broadsheet.sources.tables import read_source

#: Filters that one audit can hold: their sets have a bit each in a 64-bit number.
MOST_FILTERS = 5


def survivals(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """``rows`` (with a unique ``id``) and ``survives``: bit s is set if the row passes all filters of set s.

    Filter k of ``failing``, in the order given, belongs to the sets whose number has bit k.
    """
    sets = 1 << len(failing)
    rows = rows.withColumn("survives", F.lit((1 << sets) - 1).cast("long"))
    for k, ids in enumerate(failing.values()):
        without = sum(1 << s for s in range(sets) if not s >> k & 1)
        fails = rows.join(ids, "id", "left_semi").withColumn("survives", F.col("survives").bitwiseAND(F.lit(without).cast("long")))
        rows = stored(fails.unionByName(rows.join(ids, "id", "left_anti")), "audit-survivors")
    return rows


def audit(rows: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Counts for every order of the filters and every step in it, by part.

    ``rows`` has a unique ``id``, ``part``, and the booleans ``good`` and ``toxic``; ``failing``
    names up to :data:`MOST_FILTERS` filters by a letter each, with the ids that fail them.
    Per part, ``filter_order`` and ``step`` (from 1): documents ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter but removed earlier),
    ``unique_fails`` (failing no other filter), ``good_lost`` and ``toxic_lost`` (removed by
    it with that label), and ``shapley`` (what its filter removes, summed over all orders).
    Every part has all rows, with zeros where nothing fails; no rows give no counts.
    """
    if len(failing) > MOST_FILTERS:
        raise ValueError(f"at most {MOST_FILTERS} filters can be audited together")
    names, everything = list(failing), (1 << len(failing)) - 1
    orders: dict[tuple[int, int], list[str]] = {}
    for order in permutations(range(len(names))):
        before = 0
        for k in order:
            orders.setdefault((k, before), []).append("".join(names[i] for i in order))
            before |= 1 << k
    steps = F.array(*(F.struct(
        F.lit(k).alias("filter"), F.lit(before).alias("before"), F.lit(before | 1 << k).alias("after"), F.lit(1 << k).alias("alone"),
        F.lit(everything ^ 1 << k).alias("others"), F.lit(before.bit_count() + 1).alias("step"),
        F.lit(factorial(before.bit_count()) * factorial(len(names) - 1 - before.bit_count())).alias("orders"),
        F.array(*map(F.lit, found)).alias("names")) for (k, before), found in orders.items()))

    def passes(which: str) -> Column:
        return F.expr(f"shiftright(survives, step.{which}) & 1") == 1

    def count(rule: Column) -> Column:
        return F.sum(F.when(rule, F.col("n")).otherwise(0)).cast("long")

    removed = passes("before") & ~passes("after")
    alike = survivals(rows, failing).groupBy("part", "survives", "good", "toxic").agg(F.count("*").alias("n"))
    counts = alike.withColumn("step", F.explode(steps)).groupBy("part", "step").agg(
        count(passes("after")).alias("kept"), count(removed).alias("removed"),
        count(~passes("alone") & ~passes("before")).alias("redundant"),
        count(~passes("alone") & passes("others")).alias("unique_fails"),
        count(removed & F.col("good")).alias("good_lost"), count(removed & F.col("toxic")).alias("toxic_lost"))
    total = counts.groupBy("part", "step.filter").agg(F.sum(F.col("removed") * F.col("step.orders")).cast("long").alias("shapley"))
    return counts.withColumn("filter", F.col("step.filter")).join(total, ["part", "filter"]).select(
        "part", F.explode("step.names").alias("filter_order"), F.col("step.step").alias("step"), "kept", "removed", "redundant",
        "unique_fails", "good_lost", "toxic_lost", "shapley")


def check_texts(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Per row of ``docs``: an ``id`` of its own, ``key``, ``part`` (its source) and ``fails``, the letters of failed rules.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of the characters
    are capitals A to Z. D: one of the signs ``#$%&*|`` occurs. E: the text equals that of a
    row with a smaller key. Null texts count as empty. A null key is smaller than none.
    """
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(F.col(key).alias("key"), F.coalesce(F.col("source"), F.lit("")).alias("part"), whole.alias("text"))
    rows = rows.withColumn("words", F.regexp_extract_all("text", F.lit(WORD), F.lit(0)))
    n_words, distinct = F.size("words"), F.size(F.array_distinct("words"))
    rules = {"A": n_words < 200, "B": 2 * distinct < n_words,
             "C": 100 * F.regexp_count("text", F.lit("[A-Z]")).cast("long") > 2 * F.length("text"), "D": F.col("text").rlike("[#$%&*|]")}
    checked = stored(rows.select(F.monotonically_increasing_id().alias("id"), "key", "part", F.unhex(F.sha2("text", 256)).alias("digest"),
                                 F.array_compact(F.array(*(F.when(rule, F.lit(x)) for x, rule in rules.items()))).alias("fails")),
                     "audit-checked")
    first = checked.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeated = F.when(F.col("first") < F.col("key"), F.array(F.lit("E"))).otherwise(F.array())
    return checked.join(first, "digest", "left").select("id", "key", "part", F.concat("fails", repeated).alias("fails"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The interactions of five text filters over all documents, by source."""
    labels = read_source(spark, tables_dir, "labels").groupBy(F.col("doc_id").alias("key")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    rows = check_texts(read_source(spark, tables_dir, "documents")).join(labels, "key", "left")
    rows = stored(rows.select("id", "part", "fails", F.coalesce("good", no).alias("good"), F.coalesce("toxic", no).alias("toxic")), "audit-rows")
    failing = {x: stored(rows.filter(F.array_contains("fails", x)).select("id"), f"failing-{x}") for x in "ABCDE"}
    return audit(rows.drop("fails"), failing)
