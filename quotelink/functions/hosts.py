"""URL to host resolution.

The host is what ``java.net.URI`` reports, which is what Spark's ``try_parse_url``
uses: illegal syntax (a space, a ``%`` without two hex digits) and URLs without a
server-based authority (relative, schemeless, ``mailto:``, ``_`` or non-ASCII
letters in the host) give NULL. Case is kept and one leading lower-case ``www.``
is removed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000..U+0020 at either end of a value, as Java's String.trim removes.
# ``\z`` is the very end; ``$`` also matches before a final line break such as U+2028.
CTL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def trim_ctl(col: Column | str) -> Column:
    """Trim characters up to U+0020 (spaces, tabs, CR, other controls) at both ends."""
    return F.regexp_replace(_col(col), CTL_EDGES, "")


def url_host(url: Column | str) -> Column:
    """Host of a URL, without user info, port or one leading ``www.``; NULL if none."""
    host = F.try_parse_url(trim_ctl(url), F.lit("HOST"))
    return F.nullif(F.regexp_replace(host, r"^www\.", ""), F.lit(""))


def one_host(url: Column | str) -> Column:
    """``url_host`` as a generator of one row per URL.

    Spark computes an ordinary column anew for every later filter or join on it, but a
    generated one only once.
    """
    return F.explode(F.array(url_host(url)))


def url_is_illegal(url: Column | str) -> Column:
    """True where the URL is not legal URI syntax (Spark then reports no part at all)."""
    value = trim_ctl(url)
    return (
        F.try_parse_url(value, F.lit("PROTOCOL")).isNull()
        & F.try_parse_url(value, F.lit("PATH")).isNull()
    )


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
