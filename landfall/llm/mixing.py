"""Mixing sources to target weights by pivotal dependent rounding.

A source's target is a multiple of its size, so each document should appear a
fractional number of times. Rounding takes documents in pairs: words move from
one to the other, at random but fair, until one of the two has a whole number
of copies; the other meets the next document. The source's total never changes
on the way, so a source misses its target by no more than the last document.
Pairs form in small groups, and what each group leaves over meets the rest of
its source in the next level of a tree, so no source is ever in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.scratch import written

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_COPIES = 2
#: Documents that meet in one group of the tree.
GROUP = 64
#: Documents of a source that may change sides at a time to meet its target.
TURN = 4096
_CERTAIN = 1e-9
_ITEM = "struct<doc_id:bigint,size:bigint,whole:int,part:double>"


def word_count(text: Column | str) -> Column:
    """Number of words of a text; a null has none."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET,
                   most: int = MOST_COPIES) -> DataFrame:
    """Each source's size and target, from rows with ``source`` and ``size``.

    Sources in code point order, null last, take the weights in turn and share
    ``budget`` times all words; a target stops at ``most`` times its source's
    size and the excess goes to the others by weight. One row per source.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.array(*map(F.lit, weights))[((F.row_number().over(by_name) - 1) % len(weights)).cast("int")]
    cap = F.col("source_size") * F.lit(float(most))
    # Sources reach their caps in the order of cap by weight. With all before one capped, the
    # others share the rest at this rate; the right rate caps none of those that share.
    filling = Window.orderBy(F.col("full"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.partitionBy()
    shared = totals.withColumn("weight", turn).withColumn("full", cap / F.col("weight")).withColumn(
        "rate",
        (F.sum("source_size").over(every) * F.lit(float(budget))
         - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    level = F.max(F.when(F.col("rate") <= F.col("full"), F.col("rate"))).over(every)
    return shared.withColumn("level", level).select(
        "source", "source_size", "n_docs",
        F.least(cap, F.coalesce(F.col("weight") * F.col("level"), cap)).alias("target"))


def _chance(*parts: Column | str) -> Column:
    """A number in [0, 1) that depends on its arguments alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(state: Column, new: Column) -> Column:
    """Let the document in hand meet a new one: one of them is settled, the other stays in hand."""
    old = state["hand"]
    a, b = old["part"], new["part"]
    wa, wb = old["size"], new["size"]
    up = F.least((1 - a) * wa, b * wb)
    down = F.least(a * wa, (1 - b) * wb)
    rises = _chance(F.lit("meet"), old["doc_id"], new["doc_id"], wa, wb) * (up + down) < down
    # Which of the two reaches a whole number first, and what the other is left with.
    old_ends = F.when(rises, (1 - a) * wa <= b * wb).otherwise(a * wa <= (1 - b) * wb)
    old_whole = F.when(rises, F.lit(1.0)).otherwise(F.lit(0.0))
    old_left = F.when(rises, a + up / wa).otherwise(a - down / wa)
    new_left = F.when(rises, b - up / wb).otherwise(b + down / wb)
    bounded = lambda x: F.greatest(F.lit(0.0), F.least(F.lit(1.0), x))
    settled = F.when(old_ends, old.withField("part", old_whole)).otherwise(
        new.withField("part", 1 - old_whole))
    stays = F.when(old_ends, new.withField("part", bounded(new_left))).otherwise(
        old.withField("part", bounded(old_left)))
    return F.when(old.isNull(), F.struct(new.alias("hand"), state["done"].alias("done"))).otherwise(
        F.struct(stays.alias("hand"), F.array_append(state["done"], settled).alias("done")))


def mix(sized: DataFrame, targets: DataFrame, most: int = MOST_COPIES, group: int = GROUP) -> DataFrame:
    """How many ``copies`` of each document the mix takes.

    ``sized`` has doc_id, source and size; each of its rows comes back once, with
    source_size, target and copies (0 to ``most``). Rows that repeat a doc_id
    are rounded on their own; documents without words are not taken. The result
    depends on the rows alone, not on how they are stored or dealt out.
    """
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rows = (
        sized.select("doc_id", "source", "size").join(
            targets.withColumnRenamed("source", "own"), F.col("source").eqNullSafe(F.col("own")))
        .withColumn("whole", F.floor(share).cast("int")).withColumn("part", share - F.col("whole"))
        .withColumn("slot", F.pmod(F.xxhash64(F.lit("slot"), "doc_id", "size"),
                                   F.ceil(F.col("n_docs") / group)))
        .select("doc_id", "source", "size", "source_size", "target", "whole", "part", "slot"))
    open_ = (F.col("size") > 0) & F.col("part").between(_CERTAIN, 1 - _CERTAIN)
    settled = [rows.where(~open_)]
    rows = rows.where(open_)
    largest = targets.agg(F.max("n_docs")).first()[0] or 0
    slots = -(-largest // group)
    nothing = F.struct(F.lit(None).cast(_ITEM).alias("hand"), F.array().cast(f"array<{_ITEM}>").alias("done"))
    item = F.struct("doc_id", "size", "whole", "part")
    while slots:
        met = rows.groupBy("source", "source_size", "target", "slot").agg(
            F.aggregate(F.array_sort(F.collect_list(item)), nothing, _meet).alias("met"))
        level = written(met.select(
            "source", "source_size", "target", "slot",
            F.explode(F.array_append(F.col("met.done"), F.col("met.hand"))).alias("x"),
        ).select("x.*", "source", "source_size", "target", "slot"), "mix")
        settled.append(level.where(~open_))
        rows = level.where(open_).withColumn("slot", F.floor(F.col("slot") / group))
        slots = -(-slots // group) if slots > 1 else 0
    settled.append(rows.withColumn("part", F.round("part")))
    every = reduce(DataFrame.unionByName, settled)
    copies = F.when(F.col("size") > 0, F.col("whole") + F.round("part").cast("int")).otherwise(0)
    return _close(every.withColumn("copies", copies))


def _close(rows: DataFrame) -> DataFrame:
    """Let documents change sides until no further change brings a source's total nearer its target.

    The last document of a source is rounded alone and may be long. Others make
    up for it: in each turn those of the right side that fit the words still
    missing, or in excess, the longest first; at the end one that goes too far
    by less than is missing. Each turn at least halves what is missing, or takes
    ``TURN`` documents.
    """
    rows = written(rows.withColumn("row", F.monotonically_increasing_id()), "rounded")
    # A document may gain a copy if it was rounded down, or lose one if rounded up.
    share = F.col("target") / F.greatest(F.col("source_size"), F.lit(1))
    step = F.when(F.col("copies") < share, 1).when(F.col("copies") > share, -1).otherwise(0)
    longest = Window.partitionBy("own").orderBy(F.desc("size"), "doc_id", "row")
    while True:
        missing = written(rows.groupBy(F.col("source").alias("own")).agg(
            (F.max("target") - F.sum(F.col("copies") * F.col("size"))).alias("missing")), "missing")
        able = rows.where("size > 0").withColumn("step", step).join(
            missing, F.col("source").eqNullSafe(F.col("own"))).where(F.col("step") == F.signum("missing")).select(
            "own", "doc_id", "row", "size", "step", F.abs("missing").alias("missing"))
        fitting = able.where("size <= missing").withColumn("rank", F.row_number().over(longest)).where(
            F.col("rank") <= TURN).withColumn("words", F.sum("size").over(longest)).where("words <= missing")
        nearest = able.where("size > missing and size < 2 * missing").groupBy("own").agg(
            F.min_by(F.struct("row", "step"), F.struct("size", "doc_id", "row")).alias("x"))
        changes = written(fitting.select("row", "step"), "changes")
        last = changes.isEmpty()
        if last:
            changes = written(nearest.select("x.*"), "changes")
        rows = rows.join(changes, "row", "left").withColumn(
            "copies", F.col("copies") + F.coalesce("step", F.lit(0))).drop("step")
        if last:
            return rows.select("doc_id", "source", "size", "source_size", "target", "copies")
        rows = written(rows, "rounded")
