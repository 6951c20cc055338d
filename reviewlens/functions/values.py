"""Expressions that read the raw text values of the business-review tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date is accepted only when the first ten characters are exactly
# four digits, a dash, two digits, a dash and two digits.
_ISO_DAY = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_date(c) -> Column:
    """Calendar date in the first ten characters of a date text, else null.

    ``2016-03-04 10:11:12`` gives 2016-03-04; ``03/04/2016``, empty text,
    impossible days such as 2021-02-30, and null give null.
    """
    head = F.substring(_col(c), 1, 10)
    return F.when(head.rlike(_ISO_DAY), F.try_to_date(head, "yyyy-MM-dd"))


def normalise_attribute(c) -> Column:
    """Normalised attribute literal: ``u'free'`` and ``'free'`` become ``free``.

    Null and the text ``None`` become null first; then a leading ``u`` and
    enclosing single quotes are removed.  Other values (``True``) pass.
    """
    v = _col(c)
    return F.when(v.isNull() | (v == "None"), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(v, r"(?s)^u?'(.*)'$", "$1")
    )


def category_list(c) -> Column:
    """Categories text split at each exact comma-and-space; pieces untrimmed."""
    return F.split(_col(c), ", ")


def elite_entries(c) -> Column:
    """Elite-year entries as written, split at commas; none for empty or null."""
    v = _col(c)
    return F.when(v.isNotNull() & (v != ""), F.split(v, ",")).otherwise(F.array().cast("array<string>"))


def elite_count(c) -> Column:
    """Number of elite entries: 0 for empty text, null for null."""
    v = _col(c)
    return F.when(v == "", F.lit(0)).otherwise(F.size(F.split(v, ","))).cast("int")
