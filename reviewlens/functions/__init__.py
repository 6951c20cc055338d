"""Column expressions shared by the jobs.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation; none needs a Python UDF.
"""

from reviewlens.functions.values import (
    category_list,
    elite_count,
    elite_entries,
    normalise_attribute,
    text_to_date,
)
from reviewlens.functions.text import strip_markup, tokens_of

__all__ = [
    "category_list",
    "elite_count",
    "elite_entries",
    "normalise_attribute",
    "strip_markup",
    "text_to_date",
    "tokens_of",
]
