"""Column expressions shared by batch and streaming jobs. All run JVM-side,
with no Python UDFs."""

from txnwatch.functions.money import exact_amount, round_half_up, to_cents
from txnwatch.functions.text import csv_field, money_text
from txnwatch.functions.time import (
    ISO_INSTANT_REGEX,
    bucket_start,
    iso_utc_text,
    parse_instant,
    partition_date,
    partition_hour,
    seconds_between,
    utc,
)

__all__ = [
    "ISO_INSTANT_REGEX",
    "bucket_start",
    "csv_field",
    "money_text",
    "exact_amount",
    "iso_utc_text",
    "parse_instant",
    "partition_date",
    "partition_hour",
    "round_half_up",
    "seconds_between",
    "to_cents",
    "utc",
]
