"""Splitting text into fields and tokens.

The line formats split on a single separator character and drop trailing empty
fields. Spark's ``split``
keeps trailing empty fields, so they are stripped from the text first. An empty
text gives one empty field; a text made only of separators gives none.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text, sep: str) -> Column:
    """Fields of ``text`` split on the single character ``sep``, trailing empty fields dropped.

    ``" a  b  "`` split on ``" "`` gives ``["", "a", "", "b"]``; ``""`` gives
    ``[""]``; ``"  "`` gives ``[]``. A null text gives null.
    """
    text = _col(text)
    pattern = re.escape(sep)
    # Only a text ending with the separator has trailing empty fields to strip.
    stripped = F.when(text.endswith(sep), F.regexp_replace(text, F.lit(pattern + "+\\z"), F.lit(""))).otherwise(text)
    return (
        F.when(text == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def tokens(text) -> Column:
    """Tokens of a line: what lies between single spaces (tabs are not separators)."""
    return split_fields(text, " ")
