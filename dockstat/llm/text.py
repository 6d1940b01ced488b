"""Word rules and null-proof keys shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a longest run of characters other than space, tab, line feed,
# vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words in a text as a long; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def group_key(col: Column) -> Column:
    """A string that tells values apart and gives NULL a group of its own.

    Unlike a null-safe comparison it can be the key of a join and of a window
    over the same partitioning, so the rows move once.
    """
    return F.coalesce(F.concat(F.lit("="), col.cast("string")), F.lit("null"))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once per row.

    A column used inside a higher-order function's lambda is otherwise
    evaluated again for every element.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
