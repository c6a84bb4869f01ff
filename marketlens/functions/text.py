"""Text comparison the way the marketplace compares it.

The marketplace compares text without case and ignores trailing spaces, while Spark
compares bytes.  Keys, groups and sorts therefore use :func:`fold`, and a group
is shown by the smallest stored spelling (UTF-8 byte order is code point order).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(c: Column | str) -> Column:
    """Lower-case and drop trailing spaces; leading spaces and accents still count."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.rtrim(c))


def like_contains(c: Column | str, text: str) -> Column:
    """``c`` contains ``text`` ignoring case, with ``%`` and ``_`` as wildcards.

    A backslash in ``text`` is an ordinary character, so it is doubled before the
    pattern is handed to ``ilike`` (which would otherwise treat it as an escape).
    """
    c = F.col(c) if isinstance(c, str) else c
    pattern = "%" + text.replace("\\", "\\\\") + "%"
    return F.lower(c).like(pattern.lower())
