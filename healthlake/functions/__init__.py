"""Built-in column expressions for coded answers: rounding, filling and unit rules."""

from healthlake.functions.codes import (
    fill_missing,
    height_in_inches,
    not_in_codes,
    reset_out_of_range_children,
    weight_in_pounds,
    whole,
)

__all__ = [
    "fill_missing",
    "height_in_inches",
    "not_in_codes",
    "reset_out_of_range_children",
    "weight_in_pounds",
    "whole",
]
