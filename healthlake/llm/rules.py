"""Quality rules and robust outliers of text statistics.

Plain rules reject texts that are too short or repeat themselves.  The rest is
judged by how unusual its statistics are among texts of its language and
source: a minimum-covariance-determinant (MCD) estimate gives a centre and a
covariance that outliers can't pull, and a text too many standard distances
(Mahalanobis) away is rejected.  Small groups lean on the estimate of all texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthlake.llm.common import WORD, join_on, saved

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Share of a group's texts that the robust estimate rests on.
CORE_SHARE = 0.75
#: Refinement steps; each lowers the covariance determinant or leaves it.
STEPS = 4
#: Texts further away than this squared distance are rejected.  Under a normal
#: distribution one text in ten million is; real statistics have longer tails.
MAX_DISTANCE = 40.0
#: Median of the squared distance of normal data in four dimensions (chi-square).
NORMAL_MEDIAN = 3.3567
#: How many texts of its own a group needs for its estimate to count as much as that of all texts.
PRIOR_TEXTS = 200
#: The statistic vector, with the least spread (standard deviation) that counts
#: as such: where nearly all texts have the same value, small steps aren't odd.
STATISTICS = {"log_words": 0.5, "word_length": 0.5, "symbol_share": 0.3, "dup_line_share": 0.15}


def text_counts(text: Column) -> list[Column]:
    """n_words, word_chars, n_symbols, n_dup_lines, n_lines and n_repeat_words of a text.

    Windows of three words are compared by hash.  Hash and position share one
    64-bit number, so one primitive sort puts equal windows side by side.
    """
    text = F.coalesce(text, F.lit(""))
    return [text.alias("text"), F.regexp_extract_all(text, F.lit(WORD), F.lit(0)).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines")]


def _repeat_words(packed: Column, mask: Column) -> Column:
    """Words covered by windows that occur twice or more.

    ``packed`` is sorted and holds a window's hash in the high bits of each
    number and its position in the bits of ``mask``, so that equal windows are
    neighbours and differ in the mask's bits only.
    """
    twin = lambda x, y: F.coalesce(x.bitwiseXOR(y) <= mask, F.lit(False)) & (x.bitwiseXOR(y) >= 0)
    repeated = F.filter(packed, lambda x, i: twin(x, F.get(packed, i - 1)) | twin(x, F.get(packed, i + 1)))
    starts = F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(mask)))
    # a window covers three words, less those that the next one covers too
    return F.aggregate(
        F.zip_with(F.slice(starts, F.lit(2), F.size(starts)), F.slice(starts, F.lit(1), F.size(starts) - 1), lambda b, a: F.least(b - a, F.lit(3).cast("long"))),
        F.lit(3).cast("long"), lambda n, x: n + x,
    )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts of every document beside doc_id, lang and source; a null text has none."""
    parts = docs.select("doc_id", "lang", "source", *text_counts(F.col("text")))
    n = F.size("words")
    window = lambda i: F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))
    hashed = parts.select(
        "doc_id", "lang", "source",
        n.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").alias("n_lines"),
        F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), window)).alias("windows"),
        (F.call_function("shiftleft", F.lit(1).cast("long"), F.ceil(F.log2(n + F.lit(1))).cast("int")) - 1).alias("mask"),
    )
    packed = F.sort_array(F.transform("windows", lambda h, i: h.bitwiseOR(F.col("mask")).bitwiseXOR(F.col("mask")).bitwiseOR(i.cast("long"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    hashed = hashed.withColumn("packed", F.when(some, packed))
    repeats = F.when(F.col("packed").isNotNull(), _repeat_words(F.col("packed"), F.col("mask"))).otherwise(0)
    return hashed.withColumn("n_repeat_words", repeats.cast("long")).drop("windows", "packed", "mask")


def _vector() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {
        "log_words": F.log(words),
        "word_length": F.sqrt(F.col("word_chars") / words) * 2,
        "symbol_share": F.log1p(100 * F.col("n_symbols") / F.greatest(F.col("word_chars"), F.lit(1))),
        "dup_line_share": F.asin(F.sqrt(F.col("n_dup_lines") / F.greatest(F.col("n_lines"), F.lit(1)))),
    }


def _moments(spreads: dict[str, float]) -> list[Column]:
    """Means and covariances.

    The least spread of every statistic is added to the diagonal, which keeps
    the matrix regular where a statistic is constant.
    """
    names = list(spreads)
    means = [F.avg(a).alias(f"mean_{a}") for a in names]
    covariances = [(F.covar_pop(a, b) + (spreads[a] ** 2 if a == b else 0.0)).alias(f"cov_{a}_{b}") for a, b in _pairs(names)]
    return means + covariances


def _pairs(names: list[str]) -> list[tuple[str, str]]:
    """The entries of a lower triangular matrix, row by row."""
    return [(a, b) for i, a in enumerate(names) for b in names[: i + 1]]


def _factored(groups: DataFrame, names: list[str]) -> DataFrame:
    """Adds the Cholesky factor of each group's covariance, and the log of its determinant."""
    for a, b in _pairs(names):
        value = reduce(lambda v, c: v - F.col(f"l_{a}_{c}") * F.col(f"l_{b}_{c}"), names[:names.index(b)], F.col(f"cov_{a}_{b}"))
        groups = groups.withColumn(f"l_{a}_{b}", F.sqrt(value) if a == b else value / F.col(f"l_{b}_{b}"))
    return groups.withColumn("log_det", 2 * reduce(lambda x, y: x + y, [F.log(f"l_{a}_{a}") for a in names]))


def _distance(rows: DataFrame, names: list[str]) -> DataFrame:
    """Adds the squared Mahalanobis distance, by forward substitution."""
    for i, a in enumerate(names):
        value = reduce(lambda v, c: v - F.col(f"l_{a}_{c}") * F.col(f"z_{c}"), names[:i], F.col(a) - F.col(f"mean_{a}"))
        rows = rows.withColumn(f"z_{a}", value / F.col(f"l_{a}_{a}"))
    return rows.withColumn("distance", reduce(lambda x, y: x + y, [F.col(f"z_{a}") * F.col(f"z_{a}") for a in names]))


def robust_estimates(rows: DataFrame, keys: list[str], spreads: dict[str, float]) -> DataFrame:
    """Centre (mean_*) and covariance (cov_*) of the core of each group, and its size ``n``.

    Two starts (all rows; rows near the coordinate-wise medians) are refined
    side by side: estimate, keep the closest ``CORE_SHARE`` of the rows,
    estimate again.  The start that ends with the smaller determinant counts.
    Group sizes don't matter for memory: every step is an aggregate with
    partial sums and quantile sketches, and each group's estimate is one row.
    """
    names = list(spreads)
    medians = rows.groupBy(*keys).agg(*[F.percentile_approx(a, 0.5).alias(f"mid_{a}") for a in names])
    centred = join_on(rows, medians, keys).select(
        *keys, *names,
        reduce(lambda x, y: x + y, [F.pow((F.col(a) - F.col(f"mid_{a}")) / s, 2) for a, s in spreads.items()]).alias("distance"),
    )
    both = saved(centred.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
                 .withColumn("distance", F.when(F.col("start") == 0, F.lit(0.0)).otherwise(F.col("distance"))), "outlier-starts")
    by, current = [*keys, "start"], both
    for _ in range(STEPS):
        limits = current.groupBy(*by).agg(F.percentile_approx("distance", CORE_SHARE).alias("limit"))
        core = join_on(current, limits, by).where(F.col("distance") <= F.col("limit"))
        estimate = saved(_factored(core.groupBy(*by).agg(*_moments(spreads)), names), "outlier-estimate")
        current = _distance(join_on(both.drop("distance"), estimate, by), names).select(*by, *names, "distance")
    middle = current.groupBy(*by).agg(F.percentile_approx("distance", 0.5).alias("middle"), F.count("*").alias("n"))
    final = join_on(estimate, middle, by)
    best = final.groupBy(*keys).agg(F.min_by(F.struct(*[c for c in final.columns if c not in by]), F.struct("log_det", "start")).alias("best"))
    # the core is narrower than the whole: widen so that the median distance is that of normal data, never narrow
    scale = F.greatest(F.col("best.middle") / NORMAL_MEDIAN, F.lit(1.0))
    return best.select(
        *keys, "best.n", *[f"best.mean_{a}" for a in names], *[(F.col(f"best.cov_{a}_{b}") * scale).alias(f"cov_{a}_{b}") for a, b in _pairs(names)]
    )


def robust_distances(rows: DataFrame, keys: list[str], spreads: dict[str, float], prior: float = PRIOR_TEXTS) -> DataFrame:
    """Adds ``distance`` to ``rows``: how far each lies from the core of its group.

    A group's estimate is averaged with that of all rows, which counts as much
    as ``prior`` rows of the group: a few rows say little about how far their
    like can spread, and the more there are, the more they speak for themselves.
    """
    names = list(spreads)
    # every row counts in its own group and in the group null, which holds all
    grouped = rows.select(*names, F.explode(F.array(F.struct(*keys), F.lit(None))).alias("peers"))
    estimates = saved(robust_estimates(grouped, ["peers"], spreads), "outlier-estimates")
    values = [f"mean_{a}" for a in names] + [f"cov_{a}_{b}" for a, b in _pairs(names)]
    overall = estimates.where("peers is null").select(F.struct(*values)).scalar()
    own = F.col("n") / (F.col("n") + prior)
    blended = estimates.where("peers is not null").withColumn("overall", overall).select(
        *[F.col(f"peers.{k}").alias(k) for k in keys], *[(own * F.col(v) + (1 - own) * F.col(f"overall.{v}")).alias(v) for v in values]
    )
    factors = saved(_factored(saved(blended, "outlier-blends"), names), "outlier-factors")
    return _distance(join_on(rows, factors, keys), names).select(*rows.columns, "distance")


def judge_quality(docs: DataFrame) -> DataFrame:
    """Counts, ``base_failed``, ``distance`` and ``kept`` for every document.

    A document fails the base rules if it has fewer than 50 words, or if more
    than half of its words lie in repeated three-word windows.  The others are
    kept unless their statistics lie too far from their group.  Null and empty
    texts fail the base rules; null languages and sources are groups like any
    other; repeated rows are judged alike.  The fewer texts a group has, the
    more it is judged by what is usual in all groups.  An empty table gives an
    empty result.
    """
    counts = text_statistics(docs)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    counts = saved(counts.withColumn("base_failed", failed), "text-statistics")
    rest = counts.where("not base_failed").withColumns(_vector())
    judged = robust_distances(rest, ["lang", "source"], STATISTICS)
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    return judged.select(*columns, (F.col("distance") <= MAX_DISTANCE).alias("kept"), "distance").unionByName(
        counts.where("base_failed").select(*columns, F.lit(False).alias("kept"), F.lit(None).cast("double").alias("distance"))
    )
