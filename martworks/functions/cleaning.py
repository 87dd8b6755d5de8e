"""Contact-data cleaning as native column expressions.

Each function maps a string column to a string column and passes nulls
through, so the cleaning runs vectorised in the JVM over whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Title tokens removed from client names, matched case-sensitively as whole tokens.
TITLE_TOKENS = ["Dr.", "Miss", "Mr.", "Mrs.", "Ms.", "DDS", "DVM", "MD", "PhD"]

# North American number: optional leading run of 0, 1 or +, then 3-3-4 digit
# groups each preceded by at most one separator, then an optional extension.
PHONE_PATTERN = r"[01+]*\D?(\d{3})\D?(\d{3})\D?(\d{4})(x?\d*)"
PHONE_REPLACEMENT = "+1-$1-$2-$3$4"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def name_tokens(name) -> Column:
    """Non-empty tokens of ``name`` split on runs of white space."""
    return F.filter(F.split(_col(name), r"\s+"), lambda t: t != F.lit(""))


def strip_titles(name) -> Column:
    """Drop title tokens from a name.

    Only names holding at least one title token change: their remaining tokens
    are joined with single spaces.  Other names, including look-alikes such as
    ``Missa`` and suffixes such as ``Jr.``, keep their exact spacing.
    """
    c = _col(name)
    tokens = name_tokens(c)
    titles = F.array(*[F.lit(t) for t in TITLE_TOKENS])
    kept = F.filter(tokens, lambda t: ~F.array_contains(titles, t))
    return F.when(F.arrays_overlap(tokens, titles), F.array_join(kept, " ")).otherwise(c)


def normalize_phone(phone) -> Column:
    """Rewrite every 3-3-4 digit group as ``+1-AAA-BBB-CCCC``, keeping extensions.

    Matches are replaced left to right without overlap; other text stays and
    a phone without a match is unchanged.  ``\\d`` is ASCII-only in Java regex.
    """
    return F.regexp_replace(_col(phone), PHONE_PATTERN, PHONE_REPLACEMENT)


def address_first_line(address) -> Column:
    """Text before the first line feed, or the whole text when there is none."""
    return F.substring_index(_col(address), "\n", 1)


def address_rest(address) -> Column:
    """Text after the first line feed (later line feeds kept), or null when there is none."""
    c = _col(address)
    pos = F.instr(c, "\n")
    return F.when(pos > 0, c.substr(pos + 1, F.length(c)))


def strip_space(text) -> Column:
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(_col(text), r"^\s+|\s+$", "")


def email_key(email) -> Column:
    """Matching key of an e-mail address: trimmed and lower-cased; empty gives null."""
    k = F.lower(strip_space(email))
    return F.when(k != "", k)


def phone_key(phone) -> Column:
    """Matching key of a phone: the last ten ASCII digits before any ``x``; null if fewer."""
    digits = F.regexp_replace(F.substring_index(_col(phone), "x", 1), r"[^0-9]", "")
    return F.when(F.length(digits) >= 10, F.substring(digits, -10, 10))
