"""Text cleaning for the feature feeds.

The feeds arrive from CSV exports with encoding debris, stray control characters and
underscore padding. These rules are Column expressions (JVM regex), applied in one
projection per step so a wide table does not build a deeply nested plan.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Encoding debris that is replaced by a space: the mis-decoded no-break-space prefix,
# the mis-decoded UTF-8 byte-order mark, and the no-break space itself.
DEFAULT_DEBRIS = ("\u00c2", "\u00ef\u00bb\u00bf", "\u00a0")


# Words of printable ASCII or letters, parted by single spaces or underscores: every cleaning step
# leaves such text as it is. Letters that debris starts with don't count, nor does a final '_p'.
_WORD = "[!-^`-~\\p{L}&&[^\u00c2\u00ef]]++"
PLAIN_TEXT = rf"^{_WORD}(?:[ _]{_WORD})*+(?<!_p)\z"
PLAIN_NUMBER = r"^-?[0-9]++(?:\.[0-9]++)?\z"
# Every text that reads as a number holds a digit or one of these names. Telling the others apart
# first is much cheaper than a failed conversion.
MAYBE_NUMBER = r"(?i)[0-9]|inf|nan"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _once(value: Column, rule: Callable[[Column], Column]) -> Column:
    """``rule(value)``, with the value worked out once however often the rule names it."""
    return F.transform(F.array(value), lambda x: rule(x))[0]


def empty_to_null(c: Column) -> Column:
    """NULL for empty text."""
    return _once(c, lambda x: F.when(x != "", x))


def scrub_text(text: Column | str, debris: tuple[str, ...] = DEFAULT_DEBRIS) -> Column:
    """Remove control characters and encoding debris, collapse whitespace, trim.

    1. delete every character of Unicode category C (control, format, private use,
       unassigned) -- tabs, newlines, byte-order marks and zero-width spaces go here;
    2. replace each debris string by a space and collapse runs of whitespace to one space;
    3. trim spaces; empty text becomes NULL.
    """
    return empty_to_null(_scrubbed(_as_column(text).cast("string"), debris))


def _scrubbed(t: Column, debris: tuple[str, ...] = DEFAULT_DEBRIS) -> Column:
    x = F.regexp_replace(t, r"\p{C}", "")
    alternatives = "|".join(re.escape(d) for d in debris) + r"|\s"
    return F.trim(F.regexp_replace(x, f"(?:{alternatives})+", " "))


def normalize_underscores(text: Column | str, suffix: str = "_p") -> Column:
    """Collapse '_' runs, strip '_' at both ends, drop one trailing ``suffix``; '' -> NULL."""
    t = _as_column(text).cast("string")
    x = F.regexp_replace(t, "_+", "_")
    x = F.regexp_replace(x, "^_+|_+$", "")
    if suffix:
        x = F.regexp_replace(x, re.escape(suffix) + "$", "")
    # Text without '_' passes the three patterns unchanged; skip them for it.
    return empty_to_null(F.when(t.contains("_"), x).otherwise(t))


def clean_text(text: Column | str) -> Column:
    """Both cleaning steps in order: ``scrub_text`` then ``normalize_underscores``.

    Most values of a feed are plain and skip all patterns.
    """
    t = _as_column(text).cast("string")
    return F.when(t.isNull() | t.rlike(PLAIN_TEXT), t).otherwise(_once(_scrubbed(t), normalize_underscores))


def parse_numeric_text(text: Column | str, to: str = "double") -> Column:
    """Read a number from text: drop '%', '$', ',' and whitespace, then cast.

    '12 %' reads 12 (not 0.12), '1,5' reads 15, '(5)' and 'unknown' read NULL. No range
    check. For ``to="int"`` a trailing '.digits' is cut first, so '12.7' reads 12, while
    '1e3' stays NULL.
    """
    t = _as_column(text).cast("string")
    x = F.regexp_replace(t, r"[%$,\s]+", "")
    if to == "double":
        return F.when(t.rlike(MAYBE_NUMBER), x.try_cast("double"))
    if to == "int":
        return F.regexp_replace(x, r"^([+-]?[0-9]+)\.[0-9]*$", "$1").try_cast("int")
    raise ValueError(f"unsupported numeric type {to!r}")


def clean_number(text: Column | str) -> Column:
    """``parse_numeric_text`` of the cleaned text; plain numbers skip all clean-up."""
    t = _as_column(text).cast("string")
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double")).otherwise(_once(clean_text(t), parse_numeric_text))
