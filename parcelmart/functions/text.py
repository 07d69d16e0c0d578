"""Text cleaning and comparison helpers for the all-string landing layer."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Case- and accent-blind comparison, as the warehouse's collation compares
# category names and order statuses ('Jardineria' equals 'jardinería').
CASE_ACCENT_BLIND = "UNICODE_CI_AI"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blind(c: Column | str) -> Column:
    """The value under case- and accent-blind collation, for joins, groups and filters."""
    return F.collate(_col(c), CASE_ACCENT_BLIND)


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing spaces only; inner spaces, case and accents stay."""
    return F.trim(_col(c))


def blank_to_null(c: Column | str) -> Column:
    """Trimmed value, or NULL when it is NULL or empty after trimming."""
    t = F.trim(_col(c))
    return F.when(t == F.lit(""), F.lit(None).cast("string")).otherwise(t)


def status_is(c: Column | str, *names: str) -> Column:
    """True when the trimmed status equals one of ``names`` ignoring case and accents."""
    s = blind(F.trim(_col(c)))
    return s.isin(*names)


def _accented() -> dict[str, str]:
    """Latin letters with accents, mapped to the letter below them as Unicode decomposes it."""
    letters = map(chr, [*range(0xC0, 0x250), *range(0x1E00, 0x1F00)])
    return {c: base for c in letters if (base := unicodedata.normalize("NFD", c)[0]) != c}


def plain_text(c: Column | str) -> Column:
    """Lower-case text without accents, for names that have to be ordered as well as compared."""
    accented = _accented()
    unmarked = F.regexp_replace(_col(c), r"\p{M}", "")  # accents written as characters of their own
    return F.lower(F.translate(unmarked, "".join(accented), "".join(accented.values())))
