"""Jobs that judge requests and produce the changes they make."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.operators import imaging, pharmacy, services, treatments
from wardflow.operators import verdicts as ops
from wardflow.session import ensure_checkpoint_dir_for
from wardflow.sources.requests import KINDS, parse_requests, parsed_requests
from wardflow.sources.tables import Tables


def post_treatment_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.post_treatment_sheets(parsed_requests(t.inbox, ["treatment"]), t.stays, t.catalog("staff"),
                                     t.catalog("beds"), t.treatments)


def _settled_requests(spark: SparkSession, t: Tables, kinds: list[str]) -> DataFrame:
    """Parsed requests of ``kinds``, checkpointed: jobs that run many rules parse each body once."""
    ensure_checkpoint_dir_for(spark)
    return parsed_requests(t.inbox, kinds).checkpoint(eager=True)


def post_prescriptions(spark: SparkSession, base_dir: str, period: str | None = None) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.post_prescriptions(spark, _settled_requests(spark, t, ["prescription"]), t.stays, t.catalog("staff"),
                                  t.treatments, t.stock_lots, t.voucher_lines, period)


def merge_service_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.merge_service_orders(_settled_requests(spark, t, ["service-order"]), t.stays, t.catalog("services"),
                                    t.treatments, t.service_orders, t.patients)


def all_verdicts(spark: SparkSession, t: Tables, inbox: DataFrame) -> DataFrame:
    """One verdict ``(request_id, seq, kind, status, rule)`` per request, each from its kind's handler.

    The handler is chosen by the last path segment.  A body that does not parse
    is an error with rule 'parse'; a request whose voucher, sheet or order its
    handler does not find is one with rule 'not_found', and a request of no known
    kind one with rule 'no_handler'.  Of several verdicts the worst counts.
    """
    ensure_checkpoint_dir_for(spark)
    all_reqs = parse_requests(inbox).checkpoint(eager=True)
    reqs = all_reqs.where(F.col("parse_ok"))
    cols = ["request_id", "status", "rule"]
    parts = [
        ops.treatment_verdicts(reqs, t.stays, t.catalog("staff"), t.catalog("beds"), t.treatments).select(*cols),
        ops.prescription_verdicts(spark, reqs, t.stays, t.catalog("staff"), t.treatments, t.stock_lots,
                                  t.voucher_lines, fill=False)[0].select(*cols),
        ops.service_order_verdicts(reqs, t.stays, t.catalog("services"), t.treatments, t.service_orders,
                                   t.patients).select(*cols),
        pharmacy.void_prescriptions(reqs, t.stays, t.voucher_lines).select("request_id", "status",
                                                                          F.col("reason").alias("rule")),
        services.cancel_services(reqs, t.stays, t.service_orders, t.catalog("services"))
        .select("request_id", "status", F.lit(None).cast("string").alias("rule")),
        pharmacy.void_treatment_sheets(reqs, t.stays, t.treatments, t.voucher_lines, t.service_orders)
        .select("request_id", "status", F.col("reason").alias("rule")),
        treatments.sign_treatment_sheets(reqs, t.treatments)
        .select("request_id", "status", F.lit(None).cast("string").alias("rule")),
        pharmacy.return_drugs(reqs, t.voucher_lines).select("request_id", "status", F.col("reason").alias("rule"))
        .distinct(),
        pharmacy.reduce_prescriptions(reqs, t.voucher_lines).select("request_id", "status",
                                                                    F.lit(None).cast("string").alias("rule"))
        .distinct(),
        imaging.post_imaging_results(reqs, t.catalog("staff"), t.stays, t.service_orders)
        .select("request_id", "status", F.col("reason").alias("rule")),
        all_reqs.where(~F.col("parse_ok")).select("request_id", F.lit("error").alias("status"),
                                                  F.lit("parse").alias("rule")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rank = F.when(F.col("status") == "error", 0).when(F.col("status") == "success", 2).otherwise(1)
    worst = out.groupBy("request_id").agg(F.min(F.struct(rank.alias("rank"), "rule", "status")).alias("worst"))
    none = F.when(F.col("kind").isin(*KINDS), "not_found").otherwise("no_handler")
    return all_reqs.select("request_id", "seq", "kind").join(worst, "request_id", "left").select(
        "request_id", "seq", "kind", F.coalesce("worst.status", F.lit("error")).alias("status"),
        F.when(F.col("worst").isNull(), none).otherwise(F.col("worst.rule")).alias("rule"))


def inbox_log(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return ops.inbox_log(all_verdicts(spark, t, t.inbox), t.inbox)


def reject_log(spark: SparkSession, base_dir: str) -> DataFrame:
    ensure_checkpoint_dir_for(spark)
    t = Tables(spark, base_dir)
    reqs = _settled_requests(spark, t, ["prescription"])
    pv, _, _ = ops.prescription_verdicts(spark, reqs, t.stays, t.catalog("staff"), t.treatments, t.stock_lots,
                                      t.voucher_lines, fill=False)
    return ops.reject_log(pv, t.inbox)


def replay_inbox(spark: SparkSession, base_dir: str, max_retry: int = 5) -> DataFrame:
    """Judge again the unprocessed requests within the retry limit, in arrival order."""
    t = Tables(spark, base_dir)
    pending = t.inbox.where((F.col("processed") == F.lit(False)) & (F.col("retry_count") <= max_retry))
    return all_verdicts(spark, t, pending).orderBy("seq", "request_id")
