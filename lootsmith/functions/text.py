"""Backslash escaping for tab-separated text, compatible with database bulk loaders."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BACKSLASH = "\\"
ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r", "\0": r"\0"}


def escape_text(text: Column) -> Column:
    """Escape backslashes, tabs, line breaks and NUL characters."""
    for char, escaped in {BACKSLASH: 2 * BACKSLASH, **ESCAPES}.items():
        text = F.replace(text, F.lit(char), F.lit(escaped))
    return text


def unescape_text(text: Column) -> Column:
    """Reverse the escaping applied by ``escape_text``."""

    def unescape_segment(segment: Column) -> Column:
        for char, escaped in ESCAPES.items():
            segment = F.replace(segment, F.lit(escaped), F.lit(char))
        return segment

    # Split on escaped backslashes first so a literal backslash before "n" is not read as a newline.
    segments = F.split(text, re.escape(2 * BACKSLASH))
    unescaped = F.array_join(F.transform(segments, unescape_segment), BACKSLASH)
    return F.when(text.contains(BACKSLASH), unescaped).otherwise(text)
