"""Publication dates written as day/month/year text.

The catalogue feed writes dates as ``D/M/YYYY`` with one- or two-digit day and
month (``1/2/2026`` and ``01/02/2026`` are the same day).  Everything here is a
JVM-side column expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day, month and four-digit year, surrounding blanks allowed.
DMY_PATTERN = r"^\s*(\d{1,2})/(\d{1,2})/(\d{4})\s*$"
# Text made only of white space (including the empty string).
BLANK_PATTERN = r"^\s*$"


def _part(text: Column, index: int) -> Column:
    return F.regexp_extract(text, DMY_PATTERN, index)


def parse_dmy(text: Column | str) -> Column:
    """Parse day/month/year text to a date; anything else gives null.

    Null, blank, malformed and impossible dates (``31/02/2026``) are all null,
    and never fail the job.
    """
    text = F.col(text) if isinstance(text, str) else text
    iso = F.concat_ws(
        "-", _part(text, 3), F.lpad(_part(text, 2), 2, "0"), F.lpad(_part(text, 1), 2, "0")
    )
    return F.when(text.rlike(DMY_PATTERN), F.try_to_date(iso, "yyyy-MM-dd"))


def is_blank(text: Column | str) -> Column:
    """True for null, empty or white-space-only text."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNull() | text.rlike(BLANK_PATTERN)


def date_problem(text: Column | str) -> Column:
    """Why a non-blank date text is unusable, or null when it is fine.

    ``bad_format`` when the text is not ``D/M/YYYY``; ``impossible_date`` when
    it has that form but names no real day, such as ``29/02/2025``.
    """
    text = F.col(text) if isinstance(text, str) else text
    return (
        F.when(is_blank(text), F.lit(None).cast("string"))
        .when(~text.rlike(DMY_PATTERN), F.lit("bad_format"))
        .when(parse_dmy(text).isNull(), F.lit("impossible_date"))
    )
