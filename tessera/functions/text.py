"""Text expressions: URL removal and word tokens, all as built-in regex functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A URL runs from "http" or "www" to the next white space.  (?U) makes \S
# Unicode-aware, so a no-break space ends a URL.
URL_PATTERN = r"(?U)http\S+|www\S+"

# A word: a letter, mark, decimal digit or underscore, then any of those or
# apostrophes.
WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_][\p{L}\p{M}\p{Nd}_']*"

# Words of at least two characters, as word-cloud tokenisers take them.
CLOUD_WORD_PATTERN = r"[\p{L}\p{M}\p{Nd}_][\p{L}\p{M}\p{Nd}_']+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text) -> Column:
    """Delete every URL, leftmost first; nothing else changes."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def word_tokens(text, pattern: str = WORD_PATTERN) -> Column:
    """Lower-cased words of a text, with a trailing 's removed and pure
    numbers dropped; an array in text order."""
    raw = F.regexp_extract_all(_col(text), F.lit(pattern), 0)
    lowered = F.transform(raw, lambda w: F.regexp_replace(F.lower(w), r"'s$", ""))
    return F.filter(lowered, lambda w: ~w.rlike(r"^\p{Nd}+$") & (F.length(w) > 0))
