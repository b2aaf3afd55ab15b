"""Row-wise column expressions, all built from Spark's own functions (JVM side)."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens.session import col

# Text read as missing when numbers arrive as text.
MISSING_TEXT = ["NULL", "NA", ""]

_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (blanks, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def flag_count(names: list[str]) -> Column:
    """Sum of 0/1 flag columns; one null flag makes the sum null.

    Built as one ``aggregate`` over an array rather than a chain of additions,
    which keeps the expression tree flat however many flags there are.
    """
    if not names:
        return F.lit(None).cast("int")
    return F.aggregate(F.array(*[col(n).cast("int") for n in names]), F.lit(0), lambda acc, x: acc + x)


def null_safe_add(a: Column, b: Column) -> Column:
    """``a + b`` with a null side counting as zero, so the result is never null."""
    return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))


def parse_decimal(text: Column) -> Column:
    """Read decimal text as a double: surrounding blanks removed; anything else unreadable is null.

    ``NULL``, ``NA``, empty text and malformed numbers give null; the value
    keeps whatever sentinel it spells (``-1`` stays ``-1``).
    """
    t = strip_ws(text)
    return F.when(t.rlike(_DECIMAL), t.try_cast("double"))


def capitalize_words(text: Column) -> Column:
    """Upper-case the first character of each single-space separated word, keeping the rest.

    Unlike ``initcap`` the other letters keep their case; quotes and line
    breaks are kept as they are.
    """
    words = F.split(text, " ", -1)
    cap = F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30)))
    return F.array_join(cap, " ")


def slot_columns(names: list[str], prefix: str) -> list[tuple[int, str]]:
    """Numbered slot columns ``<prefix>1 .. <prefix>N`` present in ``names``, by slot number."""
    rx = re.compile("^" + re.escape(prefix) + r"(\d+)$")
    found = [(int(m.group(1)), n) for n in names if (m := rx.match(n))]
    return sorted(found)
