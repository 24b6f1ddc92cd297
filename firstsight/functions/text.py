"""Text column expressions. Lengths are in code points, and whitespace means Unicode whitespace."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the separators U+001C to U+001F, matching Python's str.isspace.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Maximum message length, in code points, stored in the state and the pattern table.
MAX_STORED_LENGTH = 1024


def trim(text: Column | str) -> Column:
    return F.btrim(text, F.lit(WHITE_SPACE))


def truncate(text: Column | str, length: int = MAX_STORED_LENGTH) -> Column:
    return F.substring(text, 1, length)


def truncate_with_ellipsis(text: Column | str, length: int) -> Column:
    """Truncate text for display, appending an ellipsis if it exceeds ``length``."""
    return F.concat(
        truncate(text, length), F.when(F.length(text) > length, " …").otherwise("")
    )


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the literal substrings; false if none are given."""
    return reduce(operator.or_, map(text.contains, substrings), F.lit(False))


def compute_fingerprint(sanitized: Column | str) -> Column:
    """Return a pattern's fingerprint: the SHA-256 of its sanitized text, in lowercase hex."""
    return F.sha2(sanitized, 256)


def deterministic_id(*parts: Column | str) -> Column:
    """Return a UUID-formatted ID derived only from ``parts``, so it is stable across reruns."""
    digest = F.sha2(F.to_json(F.struct(*parts)), 256)
    return F.regexp_replace(
        digest, "(.{8})(.{4})(.{4})(.{4})(.{12}).*", "$1-$2-$3-$4-$5"
    )
