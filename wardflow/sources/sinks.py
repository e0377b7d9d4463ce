"""Sinks: CSV export of the request log and other written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import utc_wall_clock

INBOX_COLUMNS = ["request_id", "seq", "received_at", "path", "query", "body", "processed", "retry_count"]


def inbox_as_text(inbox: DataFrame) -> DataFrame:
    """The request log as text columns, ready for CSV.

    NULL stays NULL (written as an empty field), instants are ISO-8601 in
    UTC, the URL parameters are JSON and booleans are ``true``/``false``.
    """
    iso = F.date_format(utc_wall_clock("received_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return inbox.select(
        F.col("request_id").cast("string").alias("request_id"),
        F.col("seq").cast("string").alias("seq"),
        iso.alias("received_at"), "path",
        F.when(F.col("query").isNotNull(), F.to_json("query")).alias("query"),
        "body",
        F.when(F.col("processed"), "true").when(~F.col("processed"), "false").alias("processed"),
        F.col("retry_count").cast("string").alias("retry_count"))


def write_csv(text: DataFrame, out_dir: str) -> None:
    """CSV with a header; quotes inside quoted fields are doubled, NULL is an empty field."""
    (text.write.mode("overwrite")
     .option("header", True).option("quote", '"').option("escape", '"')
     .option("nullValue", None).option("emptyValue", '""').option("lineSep", "\n")
     .csv(out_dir))


def read_csv(spark, out_dir: str) -> DataFrame:
    """Read an exported folder back as text columns."""
    schema = ", ".join(f"{c} string" for c in INBOX_COLUMNS)
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"')
            .option("multiLine", True).schema(schema).csv(out_dir))
