"""Text rendering for report files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def csv_field(text: Column | str) -> Column:
    """A CSV field: quoted only when it holds a comma, quote or line break, quotes doubled."""
    t = _col(text)
    needs_quotes = t.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(t, '"', '""'), F.lit('"'))
    return F.when(t.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(t)


def money_text(value: Column | str) -> Column:
    """Text of a cent amount as the shortest decimal that reads back as the same
    double, with at least one digit after the point (0.0, 5310.0, 14000.01).

    Report figures are rounded to cents, so the value is taken to
    decimal(38,2), printed plainly and stripped of trailing zeros. For amounts
    below 1e13 (at most 15 significant digits) that text is exactly the
    shortest round-trip text of the double.
    """
    plain = _col(value).cast("decimal(38,2)").cast("string")
    stripped = F.regexp_replace(plain, r"(\.\d*?)0+$", "$1")
    return F.regexp_replace(stripped, r"\.$", ".0")
