"""Column -> Column building blocks."""

from shelfwise.functions.text import (
    CI_AI, ci, ci_equals, clean_description, clean_publisher, clean_subtitle,
    clean_title, is_blank, is_four_digit_year, leading_number, normalize_keyword, ustrip,
)
from shelfwise.functions.typing import parse_number, to_amount, to_count, to_flag

__all__ = [
    "CI_AI", "ci", "ci_equals", "clean_description", "clean_publisher", "clean_subtitle",
    "clean_title", "is_blank", "is_four_digit_year", "leading_number", "normalize_keyword",
    "ustrip", "parse_number", "to_amount", "to_count", "to_flag",
]
