"""Audit of document filters: what each removes in every order in which they could run.

A document's fate depends only on the set of filters that it fails, its mask. All orders of
the filters are ranked as in a dictionary. The orders in which a mask's document leaves at a
given step then form few intervals of ranks: those that share their first filters. Each
mask's documents are added where an interval begins and taken off behind its end, and a
running sum over the ranks gives the totals of all orders at once.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskwire.llm.stores import written

SPACE = r"[\x20\x09-\x0D]+"
COPY = "E"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each filter: too short, monotonous, shouting, holding symbols."""
    words = F.array_remove(F.split(text, SPACE), "")
    return {
        "A": F.size(words) < 50,
        "B": 100 * F.size(F.array_distinct(words)) < 65 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 5 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def removal_intervals(n: int) -> list[tuple[int, int, int, int]]:
    """(mask, step, start, end): in the orders start to end - 1 a document with this mask leaves at this step.

    The i-th beginning of a given length, in dictionary order, is shared by one run of orders.
    """
    out = []
    for step in range(1, n + 1):
        width = factorial(n - step)
        for i, (*before, last) in enumerate(permutations(range(n), step)):
            masks = (m for m in range(1 << n) if m >> last & 1 and not any(m >> f & 1 for f in before))
            out += [(m, step, i * width, (i + 1) * width) for m in masks]
    return out


def masks(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """(part, mask, n, good, toxic): numbers of documents by part and by the filters that they fail.

    Beside the filters on texts, a document fails as a copy if a smaller doc_id has the same text.
    """
    text = F.coalesce("text", F.lit(""))
    own = sum((F.when(bad, 1 << i).otherwise(0) for i, bad in enumerate(text_filters(text).values())), F.lit(0))
    rows = written(docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), own.alias("own"), F.unhex(F.sha2(text, 256)).alias("digest")), "filter-masks")
    # Joined by digest and id, so that thousands of copies don't meet in one task.
    first = rows.where("doc_id is not null").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("long")).alias("good"), F.max((F.col("toxic") == 1).cast("long")).alias("toxic"))
    copy = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(text_filters(text))).otherwise(0)
    return rows.join(first, ["digest", "doc_id"], "left").join(marks, "doc_id", "left").groupBy("part", (F.col("own") + copy).alias("mask")).agg(
        F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))


def all_orders(counts: DataFrame, filters: str) -> DataFrame:
    """Totals of every order and step for a table (part, mask, n, good, toxic); ``filters`` has a letter for each bit."""
    spark, n = counts.sparkSession, len(filters)
    sums = ["n", "good", "toxic"]
    intervals = spark.createDataFrame(removal_intervals(n), "mask int, step int, start int, stop int")
    orders = spark.createDataFrame([(i, "".join(o)) for i, o in enumerate(permutations(filters))], "rank int, filter_order string")
    counts = counts.repartition("part")  # all that follows is grouped by part, and small: 2**n rows for each
    ends = counts.join(F.broadcast(intervals), "mask").select("part", "step", F.explode(F.array(
        F.struct(F.col("start").alias("rank"), *sums), F.struct(F.col("stop").alias("rank"), *((-F.col(c)).alias(c) for c in sums)))).alias("end")).select("part", "step", "end.*")

    def by_filter(test) -> Column:
        return F.array(*(F.sum(F.when(test(1 << i), F.col("n")).otherwise(0)) for i in range(n)))

    parts = counts.groupBy("part").agg(F.sum("n").alias("total"), by_filter(lambda b: F.col("mask").bitwiseAND(b) != 0).alias("failing"), by_filter(lambda b: F.col("mask") == b).alias("alone"))
    # Every order and step has a row, also where nothing changes.
    grid = parts.select("part", F.explode(F.sequence(F.lit(1), F.lit(n))).alias("step")).select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(factorial(n) - 1))).alias("rank"))
    steps = ends.where(F.col("rank") < factorial(n)).union(grid.select("part", "step", "rank", *(F.lit(0).cast("long").alias(c) for c in sums)))
    steps = steps.groupBy("part", "step", "rank").agg(*(F.sum(c).alias(c) for c in sums))
    running = Window.partitionBy("part", "step").orderBy("rank")
    steps = steps.select("part", "step", "rank", *(F.sum(c).over(running).alias(c) for c in sums)).join(F.broadcast(orders), "rank")
    at = F.expr("substring(filter_order, step, 1)")
    steps = steps.withColumn("filter", F.instr(F.lit(filters), at)).join(parts, "part")
    gone = F.sum("n").over(Window.partitionBy("part", "rank").orderBy("step"))
    return steps.select(
        "part", "filter_order", "step", (F.col("total") - gone).alias("kept"), F.col("n").alias("removed"),
        (F.element_at("failing", F.col("filter")) - F.col("n")).alias("redundant"), F.element_at("alone", F.col("filter")).alias("unique_fails"),
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), F.sum("n").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What each filter removes from each part of the documents, for all orders and steps.

    Returns part, filter_order, step and, for the filter at that step: kept (documents left
    after it), removed, redundant (failing it, but removed earlier), unique_fails (failing no
    other), good_lost and toxic_lost (removed here, by the labels) and shapley (removed by it,
    summed over all orders). Null texts are empty, a null part is the empty one; documents
    without an id are never copies, and don't make others copies. A document with several
    labels is good or toxic if one of them says so. An empty table gives no rows.
    """
    return all_orders(masks(docs, labels, part), "ABCD" + COPY)
