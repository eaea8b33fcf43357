"""Strict splitting and typing of delimited text lines.

A field is an integer only if it is base-10 text (an optional leading '-' and digits) that
fits the target width; anything else marks the line as malformed instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_PATTERN = r"\A-?[0-9]+\z"


def strict_integer(text: Column, width: str = "bigint") -> Column:
    """Integer value of ``text`` or null when it is not plain base-10 text within ``width``."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast(width))


def split_exact(text: Column, sep: str) -> Column:
    """Split at every occurrence of a literal separator, keeping empty fields and trailing ones."""
    return F.split(text, _quote(sep), -1)


def field(parts: Column, i: int) -> Column:
    """1-based field ``i`` of an array of parts, null when the line is shorter."""
    return F.try_element_at(parts, F.lit(i))


def _quote(sep: str) -> str:
    import re

    return re.escape(sep)
