"""Column expressions shared by every operator: hosts, times, quote keys and tokens."""

from quotelink.functions.hosts import one_host, trim_ctl, url_host
from quotelink.functions.times import epoch_seconds, utc_day
from quotelink.functions.text import clean_token, lexicon_tokens, quote_key, raw_tokens, word_tokens

__all__ = [
    "url_host",
    "one_host",
    "trim_ctl",
    "epoch_seconds",
    "utc_day",
    "quote_key",
    "lexicon_tokens",
    "raw_tokens",
    "clean_token",
    "word_tokens",
]
