"""String column expressions shared by the jobs.  All run JVM-side.

Java regexes with the ``(?U)`` flag treat every Unicode white-space character
(no-break space, ideographic space, line separators ...) as ``\\s``; the ASCII
information separators U+001C..U+001F are added so that a run of any of them
counts as white space too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

WS_RUN = r"(?U)[\s\x{1C}-\x{1F}]+"
EDGE_WS = r"(?U)^[\s\x{1C}-\x{1F}]+|[\s\x{1C}-\x{1F}]+$"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def collapse_ws(col) -> Column:
    """Every run of white space becomes one space; both ends trimmed; null stays null."""
    return F.trim(F.regexp_replace(_c(col), WS_RUN, " "))


def normalize_ws(col) -> Column:
    """As :func:`collapse_ws`, with null turned into the empty string."""
    return F.coalesce(collapse_ws(col), F.lit(""))


def strip_ws(col) -> Column:
    """Trim Unicode white space from both ends (``trim`` only removes ASCII spaces)."""
    return F.regexp_replace(_c(col), EDGE_WS, "")


def empty_to_null(col) -> Column:
    return F.nullif(_c(col), F.lit(""))


def is_blank(col) -> Column:
    """True for null or for text that is empty after trimming white space."""
    return F.coalesce(strip_ws(col) == F.lit(""), F.lit(True))


def title_case(col) -> Column:
    """Capitalise the first letter of every run of letters, lower-case the rest.

    ``X-TRAIL`` becomes ``X-Trail`` and ``320D`` stays ``320D``.  The text is
    split into alternating runs of letters and non-letters, and each run is
    upper-cased in its first character and lower-cased after it.
    """
    runs = F.regexp_extract_all(_c(col), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    fixed = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)),
                                                 F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_c(col).isNull(), None).otherwise(F.array_join(fixed, ""))


def label_key(col) -> Column:
    """Canonical form of a page label: lower case, trimmed, one trailing colon removed."""
    lowered = strip_ws(F.lower(_c(col)))
    return strip_ws(F.regexp_replace(lowered, r":$", ""))


def vocabulary_lookup(key: Column, mapping: dict[str, str]) -> Column:
    """Look ``key`` up in a literal map; null when absent."""
    pairs = []
    for k, v in mapping.items():
        pairs.extend([F.lit(k), F.lit(v)])
    return F.try_element_at(F.create_map(*pairs), key)
