"""Repeatable pseudo-random draws derived from a row key.

A draw is the first 8 hex digits of md5('<seed>|<tag>|<key>') read as an
unsigned integer and divided by 2^32: uniform on [0, 1), the same for a key
on every run, and independent of ordering and partitioning. Different tags
give independent draws for the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockstat.constants import DEFAULT_SEED

TWO_POW_32 = 4294967296.0


def uniform_draw(tag: str, key: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Uniform [0, 1) value determined by ``seed``, ``tag`` and the key's text."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}|{tag}|"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") / F.lit(TWO_POW_32)
