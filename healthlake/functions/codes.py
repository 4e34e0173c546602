"""Column expressions for coded survey answers.

Each function maps a Column to a Column built only from Spark's built-in
functions, so the rules run inside whole-stage code generation and never
call into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from healthlake import schema as S


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole(c: Column | str) -> Column:
    """Round a double code to the nearest whole number (halves away from zero) as bigint.

    A bare cast would truncate 2.7 to 2; this gives 3 and agrees with SQL
    engines that round on cast.  Null stays null.  The fraction is compared
    with a half (adding a half would lift values just below it), which is
    several times faster than ``round`` on doubles.
    """
    size = F.abs(_col(c))
    down = F.floor(size)
    rounded = F.when(size - down >= 0.5, down + 1).otherwise(down)
    return F.when(_col(c) < 0, -rounded).otherwise(rounded)


def fill_missing(c: Column | str, value: int = 0) -> Column:
    """A null answer becomes ``value`` (0 stands for "no answer" after cleansing)."""
    return F.coalesce(_col(c), F.lit(value).cast("long"))


def reset_out_of_range_children(c: Column | str) -> Column:
    """Child counts above 20 that are not the 88 / 99 codes become 0."""
    c = _col(c)
    out_of_range = (c > S.CHILDREN_MAX) & ~c.isin(*S.CHILDREN_KEPT_CODES)
    return F.when(out_of_range, F.lit(0).cast("long")).otherwise(c)


def _metric_value(c: Column, numerator: int, denominator: int) -> Column:
    """floor((c - 9000) * numerator / denominator) as bigint, exact for whole codes."""
    return F.floor((c - S.METRIC_PREFIX) * numerator / denominator).cast("long")


def weight_in_pounds(c: Column | str) -> Column:
    """Normalise a weight code to pounds.

    7777 (unsure), 9999 (refused) and a bare 9000 become 0; 9001-9998 is
    9000 + kilograms and becomes floor(kg * 2.2), computed as kg * 11 / 5 so
    that no binary rounding error can move the floor; pounds pass through.
    """
    c = _col(c)
    return (
        F.when(c.isin(*S.WEIGHT_MISSING_CODES), F.lit(0).cast("long"))
        .when(c.between(S.METRIC_LOW, S.METRIC_HIGH), _metric_value(c, 11, 5))
        .otherwise(c)
    )


def height_in_inches(c: Column | str, metric: bool = False) -> Column:
    """Normalise a height code to inches.

    200-711 is feet * 100 + inches and becomes feet * 12 + inches.  With
    ``metric=True`` a 9001-9998 code (9000 + centimetres) also becomes
    floor(cm / 2.54).  Every other value, including 7777 and 9999, passes
    through unchanged.
    """
    c = _col(c)
    feet_inches = (F.floor(c / 100) * 12 + c % 100).cast("long")
    rule = F.when(c.between(S.FEET_INCHES_LOW, S.FEET_INCHES_HIGH), feet_inches)
    if metric:
        rule = rule.when(c.between(S.METRIC_LOW, S.METRIC_HIGH), _metric_value(c, 100, 254))
    return rule.otherwise(c)


def not_in_codes(c: Column | str, codes) -> Column:
    """Predicate that keeps a row unless the column holds one of ``codes``.

    Matches SQL's chained ``<>``: a null column value drops the row as well.
    """
    return ~_col(c).isin(*codes)
