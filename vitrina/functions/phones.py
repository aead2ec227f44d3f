"""Phone rules: sign-up format check and the canonical form used to match accounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrina.functions.text import trim_blanks


def canonical_phone(c: Column) -> Column:
    """Keep digits and ``+``; an 11-character result starting with 8 or 7 gets ``+7`` for that digit."""
    kept = F.regexp_replace(F.coalesce(c, F.lit("")), r"[^0-9+]", "")
    russian = (F.length(kept) == 11) & (kept.startswith("8") | kept.startswith("7"))
    return F.when(russian, F.concat(F.lit("+7"), F.substring(kept, 2, 10))).otherwise(kept)


def signup_phone(c: Column) -> Column:
    """The phone without blanks and ``-().``, or null unless it is 8..20 digits with an optional leading +."""
    stripped = F.regexp_replace(c, r"[\t\n\x{0B}\f\r\p{Z}\x{FEFF}\-().]", "")
    ok = stripped.rlike(r"^\+?[0-9]+$") & (F.length(stripped) >= 8) & (F.length(stripped) <= 20)
    blank = c.isNull() | (trim_blanks(c) == "")
    return F.when(~blank & ok, stripped)
