"""Text cleaning and site-id recognition expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space, Unicode-aware ((?U) makes \s cover
# no-break spaces, tabs and the other Unicode white-space characters).
_EDGE_WS = r"(?U)^\s+|\s+$"

# A well number at the start of an upper-cased site name: letters, digits,
# a slash, digits (for example K12/0345).
WELL_PATTERN = r"^[A-Z]+[0-9]+/[0-9]+"


def strip_ws(c: Column | str) -> Column:
    """Remove all leading and trailing white space; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(c, _EDGE_WS, "")


def blank_to_null(c: Column | str) -> Column:
    """Strip white space and turn the empty string into null."""
    return F.nullif(strip_ws(c), F.lit(""))


def well_pattern_match(name: Column | str) -> Column:
    """True when the upper-cased name starts with a well number; null names give false."""
    name = F.col(name) if isinstance(name, str) else name
    return F.coalesce(F.upper(name).rlike(WELL_PATTERN), F.lit(False))


def well_id(name: Column | str) -> Column:
    """The well number at the start of the upper-cased name, or null."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(well_pattern_match(name), F.regexp_extract(F.upper(name), WELL_PATTERN, 0))


def starts_with_digit(c: Column | str) -> Column:
    """True when the text starts with an ASCII digit; null gives false."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.rlike(r"^[0-9]"), F.lit(False))
