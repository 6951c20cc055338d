"""Text expressions: markup removal and word tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Paragraph break markup found in review text.
PARAGRAPH_MARKUP = "<br /><br />"

# Split points: every character that is not an ASCII letter, digit or
# underscore (text is lower-cased first); a token is a maximal run of the rest.
NON_WORD = "[^a-z0-9_]+"
WORD = "[a-z0-9_]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_markup(c) -> Column:
    """Replace each paragraph break by a space, so two words never fuse."""
    return F.replace(_col(c), F.lit(PARAGRAPH_MARKUP), F.lit(" "))


def tokens_of(c) -> Column:
    """Lower-case word tokens in order, repeats kept, empty pieces dropped.

    Equivalent to splitting the lower-cased text at every non-word
    character and dropping empty pieces, but extracts the word runs
    directly.  ``Café isn't`` gives ``caf, isn, t``; empty or blank text
    gives [].
    """
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD), 0)
