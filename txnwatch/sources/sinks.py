"""Sink tables: alert and totals tables as Parquet or over JDBC, plus rejects.

The relational sink is the one the monitor feeds in production (NOT NULL
columns, a fraud_type domain, NUMERIC(18,2) money). Rows are checked first
(``operators.rules.check_alert_rows``) so a bad row goes to the rejects output
instead of failing the whole batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnwatch import config


def split_checked(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows in sink columns, rejected rows with ``reject_column``)."""
    accepted = checked.where(F.col("reject_column").isNull()).select(*config.ALERT_COLUMNS)
    rejected = checked.where(F.col("reject_column").isNotNull())
    return accepted, rejected


def append_parquet(rows: DataFrame, path: str) -> None:
    rows.write.mode("append").parquet(path)


def append_jdbc(
    rows: DataFrame, url: str, table: str, properties: dict[str, str], text_type: str = "VARCHAR(32672)"
) -> None:
    """Append rows to a relational table (needs the database's JDBC driver).

    When Spark creates the table, text columns are declared ``text_type`` so
    pushed-down string filters work on databases that compare CLOB columns
    poorly. Each task writes its own batch of inserts in parallel.
    """
    (
        rows.write.mode("append")
        .option("createTableColumnTypes", ", ".join(f"{c} {text_type}" for c, t in rows.dtypes if t == "string"))
        .jdbc(url=url, table=table, properties=properties)
    )


def read_jdbc(spark, url: str, table: str, properties: dict[str, str], predicates: list[str] | None = None) -> DataFrame:
    """Read a sink table; ``predicates`` split the read into parallel range queries."""
    if predicates:
        return spark.read.jdbc(url=url, table=table, predicates=predicates, properties=properties)
    return spark.read.jdbc(url=url, table=table, properties=properties)
