"""Delivery of the change log as a stream.

Every micro-batch takes the new undelivered changes and those that earlier ones
left waiting, sends their messages in order, and writes three datasets under the
job's folder, each partitioned by ``run``:

* ``replies``: every reply of the record system,
* ``settled``: changes that are delivered, dropped or given up,
* ``waiting``: all changes that wait for another attempt, as a full snapshot.

A batch that stops half-way is read again by the stream and overwrites its own
runs, so no change is lost.  It may send messages again, under the same keys.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import delivery
from wardflow.plans.outbound import hydrated
from wardflow.sources.schemas import SCHEMAS
from wardflow.sources.tables import Tables
from wardflow.streaming.jobs import job_folder, read_table_stream

OUTCOME = "change_id long, table_name string, outcome string, messages int, failures int, at timestamp"


def runs(spark: SparkSession, path: str) -> list[str]:
    """Names of the runs written under ``path``, oldest first; runs without rows count too."""
    try:
        files = spark.read.parquet(path).inputFiles()
    except AnalysisException:
        return []
    return sorted({part.removeprefix("run=") for name in files for part in name.split("/") if part.startswith("run=")})


def left_waiting(spark: SparkSession, folder: str, before: str | None = None) -> DataFrame:
    """Changes that wait for another attempt, with the ``failures`` so far, as of the last run before ``before``."""
    path = os.path.join(folder, "waiting")
    names = [name for name in runs(spark, path) if before is None or name < before]
    if names:
        return spark.read.parquet(os.path.join(path, f"run={names[-1]}"))
    return spark.createDataFrame([], SCHEMAS["change_log"]).withColumn("failures", F.lit(0))


def attempt(spark: SparkSession, source: str, folder: str, new: DataFrame, run: str, send, max_retry: int = 5) -> None:
    """Deliver ``new`` changes and those left waiting, and record what came of it as ``run``."""

    def written(df: DataFrame, name: str) -> DataFrame:
        path = os.path.join(folder, name, f"run={run}")
        df.write.mode("overwrite").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    new = new.where(~F.coalesce("processed", F.lit(False))).withColumn("failures", F.lit(0))
    log = written(new.unionByName(left_waiting(spark, folder, before=run)), "attempted")
    messages = delivery.sequence_messages(hydrated(Tables(spark, source), log.drop("failures"))).checkpoint(eager=True)
    replies = written(delivery.deliver(delivery.deliver_in_order(messages), send), "replies")

    routes = delivery.routed(log).where(F.col("route") != "drop").select("change_id").distinct().withColumn("sent_on", F.lit(True))
    sent = replies.groupBy("change_id").agg(F.min("ok").alias("ok"), F.max(F.col("call") == "held").alias("held"),
                                            F.countDistinct("step_no").cast("int").alias("messages"))
    failed = F.coalesce(~F.col("ok"), F.lit(False))
    judged = log.join(routes, "change_id", "left").join(sent, "change_id", "left") \
        .withColumn("failures", F.col("failures") + failed.cast("int"))
    outcome = F.when(F.col("sent_on").isNull(), "dropped").when(F.coalesce("held", F.lit(False)), "waiting") \
        .when(failed, F.when(F.col("failures") > max_retry, "given_up").otherwise("waiting")).otherwise("delivered")
    judged = judged.withColumn("outcome", outcome)
    written(judged.where("outcome <> 'waiting'").select(
        "change_id", "table_name", "outcome", F.coalesce("messages", F.lit(0)).alias("messages"), "failures",
        F.current_timestamp().alias("at")), "settled")
    written(judged.where("outcome = 'waiting'").select(*log.columns), "waiting")


def run_delivery(spark: SparkSession, source: str, folder: str, send=delivery.dry_run_transport,
                 max_files: int | None = None, max_retry: int = 5) -> None:
    """Deliver everything new in the change log under ``source`` through ``send``, then stop."""
    def batch(new: DataFrame, batch_id: int) -> None:
        attempt(new.sparkSession, source, folder, new, f"{batch_id:09d}", send, max_retry)

    read_table_stream(spark, source, "change_log", max_files).writeStream.foreachBatch(batch) \
        .option("checkpointLocation", os.path.join(folder, "checkpoint")).trigger(availableNow=True).start().awaitTermination()


def retry_waiting(spark: SparkSession, source: str, folder: str, send=delivery.dry_run_transport, max_retry: int = 5) -> None:
    """Try the waiting changes again without new ones.  Not to be run beside the stream."""
    last, _, again = runs(spark, os.path.join(folder, "waiting"))[-1].partition("-")
    nothing = spark.createDataFrame([], SCHEMAS["change_log"])
    attempt(spark, source, folder, nothing, f"{last}-{int(again or 0) + 1:06d}", send, max_retry)


def outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """What has become of every change so far: delivered, dropped, given_up or waiting."""
    settled = spark.read.schema(OUTCOME).parquet(os.path.join(folder, "settled")).drop("run")
    waiting = left_waiting(spark, folder).select("change_id", "table_name", F.lit("waiting").alias("outcome"),
                                                 F.lit(0).alias("messages"), "failures", F.lit(None).cast("timestamp").alias("at"))
    return settled.unionByName(waiting)


def updated_log(change_log: DataFrame, found: DataFrame) -> DataFrame:
    """The change log after ``outcomes``: delivered and dropped changes are processed, and each failure is one retry."""
    done = F.coalesce(F.col("outcome").isin("delivered", "dropped"), F.lit(False))
    j = change_log.join(found.select("change_id", "outcome", "failures", "at").distinct(), "change_id", "left")
    return j.withColumn("processed", F.when(done, True).otherwise(F.col("processed"))) \
        .withColumn("processed_at", F.when(done, F.col("at")).otherwise(F.col("processed_at"))) \
        .withColumn("retry_count", F.when(F.col("failures") > 0, F.coalesce("retry_count", F.lit(0)) + F.col("failures"))
                    .otherwise(F.col("retry_count"))).select(*change_log.columns)


def stream_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rehearse the delivery of every unprocessed change under ``base_dir`` and return what became of each."""
    folder = job_folder(spark, "delivery", base_dir)
    run_delivery(spark, base_dir, folder)
    return outcomes(spark, folder).select("change_id", "table_name", "outcome", "messages")
