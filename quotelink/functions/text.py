"""Text rules: the normal form of a quote, and the tokens the word lists match."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quotelink.functions.hosts import CTL_EDGES

# White space for quote keys: U+0000..U+0020 and the Unicode space separators.
QUOTE_SPACE = r"[\x00-\x20\p{Z}]+"


def simple_lower(text: Column) -> Column:
    """Lower case character by character: ``lower`` alone gives a final sigma its own
    form and turns a dotted capital I into two characters."""
    return F.lower(F.translate(text, "\u03a3\u0130", "\u03c3i"))


def quote_key(quote: Column | str) -> Column:
    """Normal form of a quote: lower case, runs of white space as one space, trimmed.

    Case and spacing do not matter; punctuation and accents do. Empty keys are NULL.
    """
    col = F.col(quote) if isinstance(quote, str) else quote
    spaced = F.regexp_replace(simple_lower(col), QUOTE_SPACE, " ")
    return F.nullif(F.btrim(spaced, F.lit(" ")), F.lit(""))


def raw_tokens(text: Column | str) -> Column:
    """Pieces of a text split on U+0020 only; NULL text gives one empty piece."""
    col = F.col(text) if isinstance(text, str) else text
    return F.split(F.coalesce(col, F.lit("")), " ")


def clean_token(token: Column | str) -> Column:
    """A piece trimmed of U+0000..U+0020 at both ends: the token the word lists match.

    Tabs inside a token stay; punctuation and case are kept. Applied after
    ``explode(raw_tokens(...))`` it stays inside whole-stage code generation.
    """
    col = F.col(token) if isinstance(token, str) else token
    return F.regexp_replace(col, CTL_EDGES, "")


def lexicon_tokens(text: Column | str) -> Column:
    """All tokens of a text as an array (for per-row use; prefer explode + clean_token)."""
    return F.transform(raw_tokens(text), clean_token)


def word_tokens(text: Column | str) -> Column:
    """Distinct words of a quote key (keys are already single-spaced)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.array_distinct(F.filter(F.split(col, " "), lambda t: t != ""))
