"""Text normalization of dirty identifiers, statuses and state names (built-in functions only)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from dockstat import constants as C

# Leading or trailing white space, including Unicode separators such as no-break space.
_EDGE_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_INNER_SPACE = r"[\s\p{Z}]+"


def _precomposed() -> tuple[str, str]:
    """All letters that Unicode composes from a base letter and marks, and their base letters."""
    pairs = [(chr(i), unicodedata.normalize("NFD", chr(i))) for i in range(0xC0, 0x2000)]
    pairs = [(c, d[0]) for c, d in pairs if len(d) > 1 and d[0].isalpha()]
    return "".join(c for c, _ in pairs), "".join(base for _, base in pairs)


# Decomposed accents (combining marks) are removed separately.
ACCENTED, UNACCENTED = _precomposed()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def canonical_seller_id(raw: Column | str) -> Column:
    """'S' plus the seller number padded to at least three digits; NULL if not of that shape.

    's1' and ' S0001' both give 'S001'; 'S1234' stays 'S1234'.
    """
    s = F.upper(strip_space(raw))
    digits = F.regexp_extract(s, r"^S([0-9]+)$", 1)
    number = F.regexp_replace(digits, r"^0+(?=[0-9])", "")
    padded = F.when(F.length(number) < 3, F.lpad(number, 3, "0")).otherwise(number)
    return F.when(s.rlike(r"^S[0-9]+$"), F.concat(F.lit("S"), padded))


def canonical_status(raw: Column | str) -> Column:
    """The status trimmed and lower-cased when that is a known status, else NULL."""
    s = F.lower(strip_space(raw))
    return F.when(s.isin(*C.STATUSES), s)


def comparable_name(raw: Column | str) -> Column:
    """Key that ignores case, accents, surrounding and repeated spaces and Unicode form.

    Combining marks are dropped (covering decomposed forms) and precomposed
    accented letters are mapped to their base letters.
    """
    s = F.regexp_replace(_col(raw), r"\p{M}+", "")
    s = F.translate(s, ACCENTED, UNACCENTED)
    s = F.regexp_replace(strip_space(s), _INNER_SPACE, " ")
    return F.lower(F.upper(s))  # upper case first, so that a sharp s equals ss
