"""Text column functions shared by every feed.

All of them are built from Spark built-ins so they stay inside whole-stage
code generation; none of them evaluates Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every code point that Python's str.isspace() accepts (29 of them, all below
# U+3001): tab to carriage return, the four information separators, space,
# NEL, no-break space, Ogham space, the U+2000 block, line and paragraph
# separators, narrow no-break, medium mathematical and ideographic space.
UNICODE_WHITESPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

# Label that replaces a missing text value after cleaning.
MISSING_TEXT = "N/D"

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun",
    "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _trim_ws(c: Column) -> Column:
    return F.btrim(c, F.lit(UNICODE_WHITESPACE))


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; null stays null.

    Trimming compares characters with every kind of whitespace, so text that
    starts and ends with a printable ASCII character is taken as it is.
    """
    c = _col(c)
    last = F.substring(c.cast("binary"), -1, 1)
    printable = (c >= "!") & (c < "\x7f") & last.between(F.lit(b"!"), F.lit(b"~"))
    return F.when(printable, c).otherwise(_trim_ws(c))


def clean_text(c: Column | str, missing: str = MISSING_TEXT) -> Column:
    """Strip, then label null as ``missing``; whitespace-only text ends empty."""
    return F.coalesce(strip_ws(c), F.lit(missing))


def collapse_ws(c: Column | str) -> Column:
    """Strip and collapse inner whitespace runs to a single space."""
    pattern = "[" + "".join(f"\\x{{{ord(ch):04X}}}" for ch in UNICODE_WHITESPACE) + "]+"
    return _trim_ws(F.regexp_replace(_col(c), pattern, " "))


def month_number(c: Column | str) -> Column:
    """Month number 1-12 of an English three-letter abbreviation in any case.

    The value is compared as given (callers strip it first); anything else,
    such as ``Ene``, ``Sept``, ``January`` or ``N/D``, maps to null.
    """
    mapping = F.create_map(
        *[x for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
          for x in (F.lit(m.lower()), F.lit(i))]
    )
    return mapping[F.lower(_col(c))]


def snapshot_label(source: Column | str) -> Column:
    """Eight-digit snapshot date that follows ``mx/`` in a market-feed path."""
    return F.regexp_extract(_col(source), r"mx/(\d{8})/", 1)


def snapshot_date(source: Column | str) -> Column:
    """Snapshot date of a market-feed path as a ``DATE``."""
    return F.to_date(F.nullif(snapshot_label(source), F.lit("")), "yyyyMMdd")


def erp_file_label(source: Column | str) -> Column:
    """Eight-digit batch date of an ERP path ``erp/mx/YYYY/MM/DD/...``."""
    c = _col(source)
    pattern = r"mx/(\d{4})/(\d{2})/(\d{2})/"
    return F.concat(
        F.regexp_extract(c, pattern, 1),
        F.regexp_extract(c, pattern, 2),
        F.regexp_extract(c, pattern, 3),
    )


# DuckDB spelling of the same rules, used by the SQL statements that state
# what several queries return.
SQL_WHITESPACE = "||".join(f"chr({ord(ch)})" for ch in UNICODE_WHITESPACE)


def sql_strip(expr: str) -> str:
    return f"trim({expr}, {SQL_WHITESPACE})"


def sql_clean_text(expr: str) -> str:
    return f"coalesce({sql_strip(expr)}, '{MISSING_TEXT}')"


def sql_month_number(expr: str) -> str:
    cases = " ".join(
        f"WHEN '{m.lower()}' THEN {i}" for i, m in enumerate(MONTH_ABBREVIATIONS, start=1)
    )
    return f"(CASE lower({expr}) {cases} END)"
