"""Mixing sources to target weights.

Every document gets a hash-random key.  Within its source the keys order the
documents; word counts are summed over 65,536 ranges of the key space and the
running totals of those ranges show in which range a source's budget runs
out.  Only the documents of that one range are then sorted, to find the key of
the cut.  The plan that comes out has one small row per source, so applying it
to the corpus moves no text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthlake.llm.common import WORD, join_on, saved

#: Weights of the sources in code-point order (null last), repeating.
WEIGHTS = (3, 1, 2)
#: The mix holds this share of all words.
TOTAL_SHARE = 1.5
#: No source, and no document, is repeated more often than this.
MAX_REPEATS = 2
#: Key ranges per source: a fixed split of the 64-bit key space.
RANGE_BITS = 16


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def random_key(doc_id: Column, text: Column) -> Column:
    """A key that looks random but is the same in every run."""
    return F.xxhash64(F.lit("mix"), doc_id, text)


def sized(docs: DataFrame) -> DataFrame:
    """doc_id, source, size and key of every document, without its text."""
    return docs.select(
        "doc_id", "source",
        word_count(F.col("text")).alias("size"),
        random_key(F.col("doc_id"), F.col("text")).alias("key"),
    )


def source_targets(sizes: DataFrame, weights=WEIGHTS, total_share=TOTAL_SHARE, max_repeats=MAX_REPEATS) -> DataFrame:
    """Per source its size and target.

    A level L is found such that every source gets ``min(L * weight, cap)``
    and the targets add up to the total: what capped sources leave over is
    shared again by weight until no source is above its cap.  The windows run
    over one row per source.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    cap = F.col("source_size").cast("double") * max_repeats
    weighed = per_source.select("source", "source_size", weight.alias("weight"), cap.alias("cap"))
    everything = Window.partitionBy()
    by_ratio = Window.orderBy((F.col("cap") / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    levels = weighed.withColumns({
        "total": F.sum("source_size").over(everything) * F.lit(float(total_share)),
        "capped": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
        "position": F.row_number().over(by_ratio),
        "open_weight": F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
    }).withColumn("level", (F.col("total") - F.col("capped")) / F.col("open_weight"))
    # the first source, by cap per weight, that the shared level does not fill sets the level of the rest
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct("position", "level"))).over(everything)["level"]
    return levels.withColumn("final_level", level).select(
        "source", "source_size",
        F.when(F.col("final_level").isNull(), F.col("cap")).otherwise(F.least("cap", F.col("final_level") * F.col("weight"))).alias("target"),
    )


def mixture_plan(sizes: DataFrame, **shares) -> DataFrame:
    """One row per source: how often it is used whole, and where it is cut.

    ``epochs``: whole passes over the source.  In the last, partial pass the
    documents with a key below ``cut_key`` are taken whole, and of those at
    the key ``cut_words`` words out of ``cut_size``.  ``cut_key`` is null when
    nothing is left for a partial pass.
    """
    targets = source_targets(sizes, **shares)
    budget = F.floor("target").cast("long")
    budgets = saved(targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0).cast("long").alias("epochs"),
        F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0).alias("rest"),
    ), "mix-budgets")
    key_range = F.shiftright("key", 64 - RANGE_BITS)
    ranged = sizes.withColumn("range", key_range)
    ranges = ranged.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    running = F.sum("range_size").over(Window.partitionBy("source").orderBy("range")) - F.col("range_size")
    ranges = ranges.withColumn("before", running)
    rests = budgets.select("source", "rest").where("rest > 0")
    cut_ranges = (
        join_on(ranges, rests, ["source"])
        .where((F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("range_size")))
        .select("source", "range", "before", "rest")
    )
    in_cut = (
        join_on(ranged, cut_ranges, ["source", "range"])
        .groupBy("source", "key", "before", "rest").agg(F.sum("size").alias("cut_size"))
    )
    start = F.col("before") + F.sum("cut_size").over(Window.partitionBy("source").orderBy("key")) - F.col("cut_size")
    cuts = (
        in_cut.withColumn("start", start)
        .where((F.col("start") <= F.col("rest")) & (F.col("rest") < F.col("start") + F.col("cut_size")))
        .select("source", F.col("key").alias("cut_key"), (F.col("rest") - F.col("start")).alias("cut_words"), "cut_size")
    )
    return saved(join_on(budgets.drop("rest"), cuts, ["source"], "left"), "mix-plan")


def taken_words(size: Column, key: Column) -> Column:
    """Words the mix takes of a document, repeats counted, given its source's plan.

    Repeated rows that share the key of the cut share its words.
    """
    partial = (
        F.when(key < F.col("cut_key"), size)
        .when(key == F.col("cut_key"), F.floor(F.col("cut_words") * size / F.col("cut_size")))
        .otherwise(0)
    )
    return (F.col("epochs") * size + partial).cast("long")


def mix(sizes: DataFrame, **shares) -> DataFrame:
    """doc_id, size, source_size, target, taken and source for every document of ``sized``."""
    plan = mixture_plan(sizes, **shares)
    return join_on(sizes, plan, ["source"], "left").select(
        "doc_id", "size", "source_size", "target",
        taken_words(F.col("size"), F.col("key")).alias("taken"), "source",
    )


def mixed_documents(docs: DataFrame, **shares) -> DataFrame:
    """The mixed corpus itself: every document as often as the mix takes it.

    Columns are those of ``docs``.  A document taken k times whole comes in k
    rows; the one document at which a source is cut also comes with its first
    words only, joined by single spaces.  Documents without words are left
    out, as they add nothing to the mix; an empty table gives an empty one.
    """
    plan = mixture_plan(saved(sized(docs), "mix-sizes"), **shares)
    rows = docs.select(
        F.struct(*[f"`{c}`" for c in docs.columns]).alias("doc"), "source",
        word_count(F.col("text")).alias("size"), random_key(F.col("doc_id"), F.col("text")).alias("key"),
    )
    with_plan = join_on(rows, plan, ["source"]).withColumn("taken", taken_words(F.col("size"), F.col("key")))
    last = F.col("taken") % F.col("size")
    words = F.when(F.col("copy") * F.col("size") > F.col("taken"), last)
    first_words = F.array_join(F.slice(F.regexp_extract_all("doc.text", F.lit(WORD), F.lit(0)), F.lit(1), words.cast("int")), " ")
    copies = with_plan.where("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    text = F.when(words.isNull(), F.col("doc.text")).otherwise(first_words)
    return copies.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])
