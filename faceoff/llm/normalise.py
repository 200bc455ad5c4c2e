"""Column expressions that bring texts into a comparable form."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def one_space(text: Column) -> Column:
    """``text`` with every run of white space (space, tab, line breaks, vertical tab, form feed) as one space."""
    return F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")


def single_spaced(text: Column) -> Column:
    """The words of ``text`` joined by one space, without leading or trailing white space."""
    return F.trim(one_space(text))


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
