"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def slug(c: Column | str) -> Column:
    """Field-name slug of a label.

    In order: lower-case, delete every ``/``, replace each double space by
    one space, each space by ``_``, ``à`` by ``a`` and ``é`` by ``e``.
    Other accents stay.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.lower(c)
    s = F.replace(s, F.lit("/"), F.lit(""))
    s = F.replace(s, F.lit("  "), F.lit(" "))
    s = F.replace(s, F.lit(" "), F.lit("_"))
    s = F.replace(s, F.lit("à"), F.lit("a"))
    return F.replace(s, F.lit("é"), F.lit("e"))
