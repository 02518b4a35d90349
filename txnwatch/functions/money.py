"""Money: exact sums and half-up rounding to cents.

Amounts travel as unrounded doubles. Sums are carried as decimal(30,8) so a
total does not depend on how rows were partitioned, and they are rounded half
away from zero only at the end. Casting a double to a decimal rounds its
shortest decimal text half up, so 2.675 becomes 2.68; NaN and infinities have
no decimal value and become null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnwatch import config


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_amount(amount: Column | str) -> Column:
    """The amount taken to 8 decimals; null for null, NaN, infinity or from 1e22 on."""
    return _col(amount).try_cast(config.EXACT_SUM_TYPE)


def to_cents(amount: Column | str) -> Column:
    """Amount or total as stored in a sink table: decimal(18,2), half up; null if it does not fit."""
    return _col(amount).try_cast(config.MONEY_TYPE)


def round_half_up(value: Column | str, scale: int = 2) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` is HALF_UP)."""
    return F.round(_col(value), scale)
