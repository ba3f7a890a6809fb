"""Column expressions shared by the operators."""

from adoptcast.functions.text import (
    blank_to_null, strip, lower_code, upper_code, trimmed, squeeze_spaces, parse_iso_date, has_word,
)
from adoptcast.functions.curves import response, sigmoid_effect

__all__ = [
    "blank_to_null", "strip", "lower_code", "upper_code", "trimmed", "squeeze_spaces",
    "parse_iso_date", "has_word", "response", "sigmoid_effect",
]
