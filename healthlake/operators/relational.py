"""Joins and grouped statistics over respondent entities.

Two respondent tables join on the key (``_STATE``, ``SEQNO``); where a key
has several rows on both sides every pairing counts.  The statistics here
give exactly the result of grouping those pairs without enumerating them:
the measured side is first reduced to one row per key with its row count and
sums, so the join emits one row per row of the other side and a key repeated
many times on both sides costs a multiplication, not a quadratic number of
rows.  Counts and sums are exact integers; means and deviations are formed
from them at the end.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from healthlake import schema as S

_DEC = "decimal(38,0)"


def pair_moments(
    group_side: DataFrame,
    measure_side: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    key: Sequence[str] = S.KEY,
) -> DataFrame:
    """Count, sum and sum of squares of ``measure`` over key-equal pairs, per group.

    ``group_side`` supplies the grouping columns and ``measure_side`` the
    measured column.  Returns ``group_cols`` plus ``PAIRS``, ``TOTAL`` and
    ``TOTAL_SQ`` (exact integers) for every group with at least one pair.
    A grouping column that is part of the key is taken from the key.
    """
    key = list(key)
    extra = [c for c in group_cols if c not in key]
    # The group side joins row by row (it is de-duplicated already, so a key
    # has few rows); the measure side is reduced to one row per key, so the
    # join output is never larger than the group side and partial sums start
    # right after the join.
    left = group_side.select(*key, *extra)
    m = F.col(measure).cast("long")
    right = measure_side.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n_measure"),
        F.sum(m).alias("_s1"),
        F.sum(m * m).alias("_s2"),
    )
    # 64-bit sums are exact here: answer codes are below 100, so even 10^12
    # pairs stay far below 2^63.
    return (
        left.join(right, key, "inner")
        .groupBy(*group_cols)
        .agg(
            F.sum("_n_measure").alias("PAIRS"),
            F.sum("_s1").alias("TOTAL"),
            F.sum("_s2").alias("TOTAL_SQ"),
        )
    )


def pair_sums(
    group_side: DataFrame,
    measure_side: DataFrame,
    group_cols: Sequence[str],
    measures: Sequence[str],
    key: Sequence[str] = S.KEY,
) -> DataFrame:
    """Pair count and the sum of each measure over key-equal pairs, per group.

    Returns ``group_cols``, ``PAIRS`` and ``SUM_<measure>`` for each measure.
    """
    key = list(key)
    extra = [c for c in group_cols if c not in key]
    left = group_side.select(*key, *extra)
    right = measure_side.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_n_measure"),
        *[F.sum(F.col(m).cast("long")).alias(f"_s_{m}") for m in measures],
    )
    return (
        left.join(right, key, "inner")
        .groupBy(*group_cols)
        .agg(
            F.sum("_n_measure").alias("PAIRS"),
            *[F.sum(f"_s_{m}").alias(f"SUM_{m}") for m in measures],
        )
    )


def mean_of(pairs: Column | str, total: Column | str) -> Column:
    """Mean from an exact count and sum; null for an empty group."""
    pairs = F.col(pairs) if isinstance(pairs, str) else pairs
    total = F.col(total) if isinstance(total, str) else total
    return F.when(pairs > 0, total.cast("double") / pairs.cast("double"))


def sample_stddev_of(pairs: str, total: str, total_sq: str) -> Column:
    """Sample standard deviation (divisor n - 1) from exact moments; null when n < 2.

    The variance numerator n * sum(x^2) - sum(x)^2 is formed in exact decimal
    arithmetic, so the only rounding is the final division and square root.
    """
    n = F.col(pairs).cast(_DEC)
    numerator = n * F.col(total_sq).cast(_DEC) - F.col(total).cast(_DEC) * F.col(total).cast(_DEC)
    variance = numerator.cast("double") / (n * (n - 1)).cast("double")
    return F.when(F.col(pairs) > 1, F.sqrt(F.greatest(variance, F.lit(0.0))))


def pair_average(
    group_side: DataFrame,
    measure_side: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    alias: str,
    with_pairs: bool = False,
) -> DataFrame:
    """Average of ``measure`` over key-equal pairs, per group."""
    moments = pair_moments(group_side, measure_side, group_cols, measure)
    cols = [F.col(c) for c in group_cols]
    if with_pairs:
        cols.append(F.col("PAIRS"))
    cols.append(mean_of("PAIRS", "TOTAL").alias(alias))
    return moments.select(*cols)


def pair_stddev(
    group_side: DataFrame,
    measure_side: DataFrame,
    group_cols: Sequence[str],
    measure: str,
    alias: str,
) -> DataFrame:
    """Sample standard deviation of ``measure`` over key-equal pairs, per group."""
    moments = pair_moments(group_side, measure_side, group_cols, measure)
    return moments.select(
        *[F.col(c) for c in group_cols],
        sample_stddev_of("PAIRS", "TOTAL", "TOTAL_SQ").alias(alias),
    )


def pair_counts(
    left: DataFrame, right: DataFrame, left_cols: Sequence[str], right_cols: Sequence[str],
    key: Sequence[str] = S.KEY,
) -> DataFrame:
    """Number of key-equal pairs per combination of left and right columns."""
    key = list(key)
    lc = [c for c in left_cols if c not in key]
    rc = [c for c in right_cols if c not in key]
    la = left.groupBy(*key, *lc).agg(F.count(F.lit(1)).alias("_nl"))
    ra = right.groupBy(*key, *rc).agg(F.count(F.lit(1)).alias("_nr"))
    return (
        la.join(ra, key, "inner")
        .groupBy(*left_cols, *[c for c in right_cols if c not in left_cols])
        .agg(F.sum(F.col("_nl") * F.col("_nr")).alias("PAIRS"))
    )


def top_per_key(
    df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], k: int
) -> DataFrame:
    """At most ``k`` rows per key value, the first ones in ``order``.

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each map task sends at most ``k`` rows per key and a hot key
    never lands whole in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= k).drop("_rank")


def bounded_pair_join(
    x: DataFrame,
    y: DataFrame,
    on: Sequence[tuple[str, str]],
    how: str,
    k: int,
    x_order: Sequence[str] = (),
    y_order: Sequence[str] = (),
    order: Sequence[Column] = (),
) -> DataFrame:
    """The first ``k`` rows of a many-to-many join, without enumerating all pairs.

    ``x`` and ``y`` are aliased ``x`` and ``y``; ``on`` lists equal column
    pairs.  Before joining, each side keeps only its first ``k`` rows per join
    value in its own order.  Any pair that a dropped row would have formed is
    matched by ``k`` kept rows that come no later with the same partners, so
    the first ``k`` joined rows in ``order`` are unchanged, and an outer
    join's unmatched rows stay unmatched.
    """
    xk = [c for c, _ in on]
    yk = [c for _, c in on]
    xs = top_per_key(x, xk, [F.col(c).asc_nulls_first() for c in x_order] or [F.lit(0)], k)
    ys = top_per_key(y, yk, [F.col(c).asc_nulls_first() for c in y_order] or [F.lit(0)], k)
    cond = [F.col(f"x.{a}") == F.col(f"y.{b}") for a, b in on]
    joined = xs.alias("x").join(ys.alias("y"), cond, how)
    if order:
        joined = joined.orderBy(*order)
    return joined.limit(k)

