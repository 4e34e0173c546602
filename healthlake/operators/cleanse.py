"""Cleansing rules for modelled entities.

Cleansing keeps every row and key and rewrites answers only: a missing
answer becomes 0 ("no answer"), and the demographic entity also resets
impossible child counts and missing-weight codes and converts units.  Each
rule is one projection of built-in expressions, fused with the scan by
whole-stage code generation.  Applying a cleanser twice changes nothing.

Note that the 0 filled in for a missing answer, like the survey's own
unsure / refused codes, stays a value: averages over cleansed codes are
means of codes, not rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from healthlake import schema as S
from healthlake.functions import (
    fill_missing,
    height_in_inches,
    reset_out_of_range_children,
    weight_in_pounds,
)


def fill_answers(df: DataFrame, entity: S.Entity) -> DataFrame:
    """Null answers become 0; keys and other columns are untouched."""
    return df.withColumns({c: fill_missing(c) for c in entity.answers})


def clean_demographic(df: DataFrame, metric_height: bool = False) -> DataFrame:
    """Fill nulls, then apply the demographic range and unit rules.

    CHILDREN above 20 (other than 88 / 99) becomes 0; WEIGHT2 missing codes
    become 0 and kilograms become pounds; HEIGHT3 feet-and-inches become
    inches, and with ``metric_height`` centimetres become inches as well.
    """
    filled = fill_answers(df, S.DEMOGRAPHIC)
    return filled.withColumns(
        {
            "CHILDREN": reset_out_of_range_children("CHILDREN"),
            "WEIGHT2": weight_in_pounds("WEIGHT2"),
            "HEIGHT3": height_in_inches("HEIGHT3", metric=metric_height),
        }
    )


def cleanse(df: DataFrame, entity: S.Entity, metric_height: bool = False) -> DataFrame:
    """The cleanser of ``entity``: the demographic rules, or null filling."""
    if entity is S.DEMOGRAPHIC or entity.name == S.DEMOGRAPHIC.name:
        return clean_demographic(df, metric_height=metric_height)
    return fill_answers(df, entity)
