"""Text rules: whitespace trimming, length in UTF-16 units, markup stripping, facet filters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters a browser-side trim() removes: ASCII blanks, every Unicode space and the BOM.
BLANK = r"[\t\n\x{0B}\f\r\p{Z}\x{FEFF}]"
#: Any character except a line terminator (what "." means in a single-line pattern).
NOT_EOL = r"[^\n\r\x{2028}\x{2029}]"

#: Filter values that mean "no filter": all, all categories, all brands, any (two genders).
ANY_SENTINELS = ("all", "Все категории", "Все бренды", "Любой", "Любая")
#: The five facet columns a catalog request can filter on.
FACETS = ("category", "brand", "model", "color", "memory")
#: Longest accepted filter value, in UTF-16 code units.
MAX_FILTER_LENGTH = 100


def trim_blanks(c: Column) -> Column:
    """Strip leading and trailing blanks, tabs and Unicode spaces."""
    return F.regexp_replace(c, rf"^{BLANK}+|{BLANK}+\z", "")


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, so an emoji counts as two."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


def filter_value(c: Column) -> Column:
    """A trimmed facet filter, or null when it is absent, blank, too long or an "any" sentinel."""
    t = trim_blanks(c)
    ignored = t.isNull() | (t == "") | (utf16_length(t) > MAX_FILTER_LENGTH) | t.isin(*ANY_SENTINELS)
    return F.when(ignored, F.lit(None).cast("string")).otherwise(t)


def strip_markup(c: Column) -> Column:
    """Remove single-line script elements, ``javascript:`` and ``on…=`` handler prefixes, ignoring case.

    The handler pattern has no word boundary, so ``iPhone =`` loses ``one =``; this
    is cleanup of submitted text, not an HTML sanitiser.
    """
    c = F.regexp_replace(c, rf"(?i)<script{NOT_EOL}*?>{NOT_EOL}*?</script>", "")
    c = F.regexp_replace(c, r"(?i)javascript:", "")
    return F.regexp_replace(c, rf"(?i)on[A-Za-z0-9_]+{BLANK}*=", "")


def clean_text(c: Column) -> Column:
    """One cleaning pass: trim, then strip markup."""
    return strip_markup(trim_blanks(c))


def valid_image_url(c: Column) -> Column:
    """An http(s) URL of 1..2048 UTF-16 units once trimmed, with a non-empty host without blanks."""
    t = trim_blanks(c)
    host_ok = t.rlike(rf"(?is)^https?://[^/?#\\\t\n\x{{0B}}\f\r\p{{Z}}\x{{FEFF}}]+([/?#\\].*)?\z")
    return F.coalesce(t.isNotNull() & (utf16_length(t) >= 1) & (utf16_length(t) <= 2048) & host_ok, F.lit(False))
