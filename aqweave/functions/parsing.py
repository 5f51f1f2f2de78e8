"""Text-to-type parsing as built-in column expressions.

Raw objects carry every field as text.  These helpers turn it into typed
values without raising on bad input (ANSI mode stays on): unparsable text
becomes NULL and the row is kept, so quarantine reports can explain it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DECIMAL_PATTERN = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*$"
_HOUR_PATTERN = r"^\s*[0-9]+\s*:"
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite_double(c: Column | str) -> Column:
    """The plain decimal number in a text field; empty text, NaN, infinities and forms such as ``12.5d`` give NULL."""
    c = _col(c)
    d = F.when(c.rlike(_DECIMAL_PATTERN), c.try_cast("double"))
    return F.nullif(F.nullif(d, F.lit(float("inf"))), F.lit(float("-inf")))  # unlike a comparison, reads the text once


def strict_date(c: Column | str) -> Column:
    """A ``YYYY-MM-DD`` text as a date; other shapes and impossible days give NULL."""
    c = _col(c)
    return F.when(c.rlike(_DATE_PATTERN), c.try_cast("date"))


def hour_of(c: Column | str) -> Column:
    """The integer before ``:`` in an ``HH:MM`` text (``"13:00"`` gives 13); NULL without a colon."""
    c = _col(c)
    return F.when(c.rlike(_HOUR_PATTERN), F.substring_index(c, ":", 1).try_cast("int"))


def valid_hour(c: Column | str) -> Column:
    """True when the text has an hour from 0 to 23 before ``:``; NULL text is not valid."""
    h = hour_of(c)
    return F.coalesce(h.between(0, 23), F.lit(False))


def trim_whitespace(c: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")
