"""Word and size expressions shared by the text operators, all built from Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def word_array(text: Column) -> Column:
    """The words of a text, split at ASCII white space; null counts as empty."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def word_count(text: Column) -> Column:
    """Number of words of a text as a long; null has none."""
    return F.size(word_array(text)).cast("long")


def unit_interval(hashed: Column) -> Column:
    """A double strictly between 0 and 1 from the upper 52 bits of a 64-bit hash."""
    return (F.shiftrightunsigned(hashed, 12).cast("double") + 0.5) / float(2**52)
