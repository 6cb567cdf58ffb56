"""Column expressions for the text rules shared by several jobs."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def empty_to_null(c: str | Column) -> Column:
    """NULL for ``''``; other values, blanks included, pass through."""
    c = col(c)
    return F.when(c != F.lit(""), c)


def present(c: str | Column) -> Column:
    """True when a value is neither NULL nor ``''``."""
    c = col(c)
    return c.isNotNull() & (c != F.lit(""))


def blank(c: str | Column) -> Column:
    """True when a value is NULL or only white space (tabs and newlines too)."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def strip(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind, Unicode included."""
    return F.regexp_replace(col(c), r"^(?U)\s+|(?U)\s+$", "")


def number(c: str | Column) -> Column:
    """The number that a text holds and nothing else; NULL for ``30d``, ``NaN`` and the like."""
    text = strip(c)
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def or_fallback(value: str | Column, fallback: str | Column) -> Column:
    """The value unless it is NULL or ``''``, else the fallback (which may be NULL)."""
    fb = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(empty_to_null(value), fb)


def like_contains(value: str | Column, needle: str, legacy: bool = False) -> Column:
    """Case-insensitive substring test in which ``%`` and ``_`` stay wildcards.

    The current generation treats a backslash as an escape, the older one as a
    literal; both lower-case with Unicode rules. NULL never matches.
    """
    pattern = needle.lower()
    if legacy:
        pattern = pattern.replace("\\", "\\\\")
    else:
        # An escaped ordinary character is itself; a lone backslash at the end stands for one.
        pattern = re.sub(r"\\(.?)", lambda m: m[0] if m[1] and m[1] in "%_\\" else m[1] or "\\\\", pattern, flags=re.DOTALL)
    return F.coalesce(F.lower(col(value)).like(f"%{pattern}%"), F.lit(False))


def slug(c: str | Column) -> Column:
    """Folder-safe name: runs of non-alphanumerics become '-', edges trimmed, lower-case."""
    s = F.lower(F.regexp_replace(F.regexp_replace(col(c), "[^A-Za-z0-9]+", "-"), "^-+|-+$", ""))
    return F.when(F.coalesce(s, F.lit("")) == F.lit(""), F.lit("event")).otherwise(s)


# College names that rank first in the public listing, best first.
PRIORITY_COLLEGES = ("iit madras", "iit bombay", "iit delhi", "coep", "vit pune", "walchand")


def college_tier(c: str | Column, priority: Sequence[str] = PRIORITY_COLLEGES) -> Column:
    """Index of the first priority name found in the lower-cased college, else 10."""
    low = F.lower(col(c))
    tier = F.lit(10)
    for i, name in reversed(list(enumerate(priority))):
        tier = F.when(F.coalesce(low.contains(name), F.lit(False)), F.lit(i)).otherwise(tier)
    return tier.cast("int")


def labelled_join(pairs: Sequence[tuple[str, str | Column]], sep: str = " | ") -> Column:
    """Join ``Label: value`` parts for values that are neither NULL nor ``''``."""
    parts = [F.when(present(v), F.concat(F.lit(f"{label}: "), col(v))) for label, v in pairs]
    return F.concat_ws(sep, *parts)


def rupees_text(paise: str | Column) -> Column:
    """Paise as rupees text: whole when divisible by 100, else with two decimals."""
    p = F.coalesce(col(paise), F.lit(0)).cast("decimal(20,0)")
    rupees = p / F.lit(100)
    return F.when(p % 100 == 0, rupees.cast("decimal(20,0)").cast("string")).otherwise(
        rupees.cast("decimal(22,2)").cast("string")
    )
