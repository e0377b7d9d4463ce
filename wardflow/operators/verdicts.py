"""Rule runner and posting jobs: verdicts per request and the changes they make.

All rules are evaluated for every request (none throws on bad rows); the
verdict keeps the lowest-ranked violation, which is the one a check-by-check
handler would have stopped at.  Requests without a violation are accepted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.functions.columns import QTY, blank_to_null, live, to_qty, to_ts
from wardflow.operators import pharmacy, rules, services, treatments
from wardflow.session import ensure_checkpoint_dir_for
from wardflow.sources.request_parts import prescription_lines
from wardflow.sources.requests import body_field, code, entries

# Order in which each kind's checks run; the first failing one is reported.
TREATMENT_RULES = ["vitals", "bed", "taken", "note", "stay", "staff", "diagnosis_limit"]
PRESCRIPTION_RULES = ["stay", "sheet", "references", "staff", "period", "both", "stores", "cabinets",
                      "locked", "stock", "overlap"]
SERVICE_ORDER_RULES = ["stay", "references", "sheet", "before_admission", "repeat_interval", "pending_duplicate",
                       "dropped", "changed"]


def _ranked(df: DataFrame, order: list[str], status: str = "error") -> DataFrame:
    rank = F.array_position(F.array(*[F.lit(x) for x in order]), F.col("rule"))
    return df.select("request_id", "rule", rank.alias("rank"), F.lit(status).alias("status"))


def first_violation(requests: DataFrame, violations: list[DataFrame]) -> DataFrame:
    """One verdict per request: the lowest-ranked violation, else success."""
    allv = violations[0]
    for v in violations[1:]:
        allv = allv.unionByName(v)
    worst = allv.groupBy("request_id").agg(F.min(F.struct("rank", "rule", "status")).alias("v"))
    j = requests.select("request_id", "seq", "kind").join(worst, "request_id", "left")
    return j.select("request_id", "seq", "kind",
                    F.coalesce(F.col("v.status"), F.lit("success")).alias("status"),
                    F.col("v.rule").alias("rule"))


def missing_sheet(reqs: DataFrame, treatments_df: DataFrame) -> DataFrame:
    """Requests naming a treatment sheet that is not stored (or no sheet at all)."""
    sheets = treatments_df.select("sheet_id").distinct()
    return reqs.join(sheets, "sheet_id", "left_anti").select("request_id", F.lit("sheet").alias("rule"))


def locked_vouchers(reqs: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """Prescription requests that would replace a voucher already dispensed or paid."""
    locked = voucher_lines.where(live() & ((F.col("dispensed") == 1) | (F.col("paid") == 1))).select("voucher_id").distinct()
    return reqs.select("request_id", code("PresCode").alias("voucher_id")).join(locked, "voucher_id", "left_semi") \
        .select("request_id", F.lit("locked").alias("rule"))


def treatment_verdicts(reqs, stays, staff, beds, treatments_df, limit: int = 5) -> DataFrame:
    r = reqs.where(F.col("kind") == "treatment")
    v = [
        _ranked(rules.check_required(r), TREATMENT_RULES),
        _ranked(rules.check_bed(r, stays, beds, mode=2), TREATMENT_RULES),
        _ranked(rules.check_active_stay(r, stays).select("request_id", "rule"), TREATMENT_RULES),
        _ranked(rules.check_staff(r, staff).select("request_id", F.lit("staff").alias("rule")).distinct(),
                TREATMENT_RULES),
        _ranked(rules.check_diagnosis_limit(r, treatments_df, limit).select(
            "request_id", F.lit("diagnosis_limit").alias("rule")), TREATMENT_RULES),
    ]
    return first_violation(r, v)


def prescription_verdicts(spark, reqs, stays, staff, treatments_df, stock_lots, voucher_lines,
                          period: str | None = None, overlap_mode: int = 1, fill: bool = True):
    """Verdicts of prescription requests, including the all-or-nothing allocation.

    Returns ``(verdicts, allocations, versions)``, the last two from
    ``pharmacy.allocate_versions``; with ``fill`` False the lots are
    not filled and ``allocations`` is None (for callers needing verdicts only).  The checks ranked before stock are
    settled first (and checkpointed, since both the allocation and the final
    verdicts read them); allocation runs over the requests that pass them;
    the prescriber overlap, ranked after stock, rejects only in modes above 1.
    """
    r = reqs.where(F.col("kind") == "prescription")
    v = [
        _ranked(rules.check_active_stay(r, stays).select("request_id", "rule"), PRESCRIPTION_RULES),
        _ranked(missing_sheet(r, treatments_df), PRESCRIPTION_RULES),
        _ranked(rules.unknown_drug_codes(r, stock_lots).select("request_id", F.lit("references").alias("rule"))
                .distinct(), PRESCRIPTION_RULES),
        _ranked(rules.check_staff(r, staff).select("request_id", F.lit("staff").alias("rule")).distinct(),
                PRESCRIPTION_RULES),
        _ranked(rules.check_dates(r, stays, period).select("request_id", "rule"), PRESCRIPTION_RULES),
        _ranked(rules.check_single_source(r), PRESCRIPTION_RULES),
        _ranked(locked_vouchers(r, voucher_lines), PRESCRIPTION_RULES),
    ]
    before_stock = first_violation(r, v).checkpoint(eager=True)
    passed = r.join(before_stock.where(F.col("status") == "success").select("request_id"), "request_id", "left_semi")
    allocations, alloc_verdicts, _ = pharmacy.allocate_versions(passed, stock_lots, voucher_lines, fill=fill)
    later = [_ranked(alloc_verdicts.where(F.col("status") == "rejected").select(
        "request_id", F.lit("stock").alias("rule")), PRESCRIPTION_RULES)]
    if overlap_mode > 1:
        later.append(_ranked(rules.check_prescriber_overlap(r, voucher_lines, mode=overlap_mode)
                             .select("request_id", F.lit("overlap").alias("rule")).distinct(), PRESCRIPTION_RULES))
    late = later[0]
    for x in later[1:]:
        late = late.unionByName(x)
    worst = late.groupBy("request_id").agg(F.min(F.struct("rank", "rule", "status")).alias("v"))
    j = before_stock.join(worst, "request_id", "left")
    ok = F.col("status") == "success"
    verdicts = j.select("request_id", "seq", "kind",
                        F.when(ok & F.col("v").isNotNull(), F.col("v.status")).otherwise(F.col("status")).alias("status"),
                        F.when(ok & F.col("v").isNotNull(), F.col("v.rule")).otherwise(F.col("rule")).alias("rule"))
    return verdicts, allocations, alloc_verdicts


def service_order_verdicts(reqs, stays, services_df, treatments_df, service_orders, patients) -> DataFrame:
    """Verdicts of service-order requests.

    Each rule is settled in the checkpoint folder before the next one runs: the small tables
    that their joins send to all executors would fill the driver's memory if all were built at once.
    """
    ensure_checkpoint_dir_for(reqs.sparkSession)
    r = reqs.where(F.col("kind") == "service-order")
    children = services.wanted_lines(r, services_df, patients).where("is_child")
    v = [
        _ranked(rules.check_active_stay(r, stays).select("request_id", "rule"), SERVICE_ORDER_RULES),
        _ranked(rules.unknown_service_codes(r, services_df).select("request_id", F.lit("references").alias("rule"))
                .distinct(), SERVICE_ORDER_RULES),
        _ranked(missing_sheet(r, treatments_df), SERVICE_ORDER_RULES),
        _ranked(rules.check_dates(r, stays).where(F.col("rule") == "before_admission"), SERVICE_ORDER_RULES),
        _ranked(services.check_repeat_interval(r, service_orders, services_df, patients, stays)
                .select("request_id", F.lit("repeat_interval").alias("rule")), SERVICE_ORDER_RULES),
        _ranked(services.check_pending_duplicate(r, service_orders, services_df)
                .select("request_id", F.lit("pending_duplicate").alias("rule")).distinct(), SERVICE_ORDER_RULES),
        _ranked(services.check_locked_lines(r, service_orders, children, own_stay=True).select("request_id", "rule").distinct(),
                SERVICE_ORDER_RULES),
    ]
    return first_violation(r, [rule.checkpoint(eager=True) for rule in v])


def post_treatment_sheets(reqs, stays, staff, beds, treatments_df) -> DataFrame:
    """Verdict per treatment request and the sheet row it upserts when accepted.

    An accepted request writes its sheet with ``from_emr`` 1, the folded
    diagnoses, blood pressure as ``sys/dia`` and height in metres; the
    period is set from the sheet time.  ``action`` says whether the sheet
    already existed.  When several accepted requests target one sheet, the
    snapshot keeps the last received (``latest`` true).
    """
    from pyspark.sql.window import Window

    verdicts = treatment_verdicts(reqs, stays, staff, beds, treatments_df)
    r = reqs.where(F.col("kind") == "treatment")
    vs = F.from_json(body_field("VitalSign"), "map<string,string>")
    noted = to_ts(body_field("TPDate"))
    rows = r.select(
        "request_id", "sheet_id", "patient_id", "visit_id", "record_id",
        code("DepartmentCode").alias("dept_id"), code("BedNo").alias("bed_id"),
        code("TreatmentDoctorCode").alias("staff_id"), noted.alias("noted_at"),
        body_field("Infor").alias("note"),
        treatments.folded_diagnoses(body_field("Diagnosis")).alias("dx"),
        F.concat(vs.getItem("BloodPressureSystolic"), F.lit("/"), vs.getItem("BloodPressureDiastolic"))
        .alias("blood_pressure"),
        to_qty(vs.getItem("Pulse")).alias("pulse"), to_qty(vs.getItem("BodyTemperature")).alias("temperature"),
        to_qty(vs.getItem("Weight")).alias("weight"),
        (to_qty(vs.getItem("Height")) / 100).cast(QTY).alias("height"),
        body_field("SignStatus").try_cast("int").alias("sign_status"),
        F.date_format(noted, "yyyy").alias("period_year"), F.date_format(noted, "MM").alias("period_month"))
    existing = treatments_df.select("sheet_id").distinct().withColumn("_exists", F.lit(True))
    accepted = verdicts.where(F.col("status") == "success").select("request_id", "seq")
    out = rows.join(accepted, "request_id").join(existing, "sheet_id", "left")
    latest = F.col("seq") == F.max("seq").over(Window.partitionBy("sheet_id"))
    out = out.select("request_id", "seq", "sheet_id", "patient_id", "visit_id", "record_id", "dept_id", "bed_id",
                     "staff_id", "noted_at", "note", "dx.*", "blood_pressure", "pulse", "temperature", "weight",
                     "height", "sign_status", "period_year", "period_month",
                     F.when(F.col("_exists"), "update").otherwise("insert").alias("action"),
                     latest.alias("latest"))
    return verdicts.join(out.drop("seq"), "request_id", "left")


# Lists in a treatment request that are requests of their own.
NESTED = {"prescription": "Prescriptions", "service-order": "ParaClinRequests"}


def nested_requests(reqs: DataFrame, kind: str) -> DataFrame:
    """The requests of ``kind`` that treatment requests carry, under the treatment request's id and keys."""
    return reqs.where(F.size(entries(NESTED[kind])) > 0).withColumn("kind", F.lit(kind))


def post_prescriptions(spark, reqs, stays, staff, treatments_df, stock_lots, voucher_lines,
                       period: str | None = None) -> DataFrame:
    """Verdict per prescription request and, when accepted, its new voucher lines.

    Each allocated (line, lot) becomes one voucher line priced at the lot's sale
    price, with the header fields of the request; other requests have one row
    without a line.  ``replaces_earlier`` tells that live lines are stored under
    the voucher's number, which the new ones replace and whose stock they may
    use; a voucher already dispensed or paid is refused ('locked').  When
    a voucher is received again in the same batch, only its last accepted version
    has lines, and ``replaced_by`` names that request on the ones before.
    """
    verdicts, allocations, versions = prescription_verdicts(spark, reqs, stays, staff, treatments_df, stock_lots,
                                                  voucher_lines, period)
    lines = prescription_lines(reqs.where(F.col("kind") == "prescription"))
    lots = stock_lots.select("lot_id", "lot_no", "expiry", "store_id", "cabinet_id")
    new_lines = allocations.join(lines.select("request_id", "line_no", "voucher_id", "drug_id", "morning",
                                              "midday", "afternoon", "evening", "is_hi", "doctor_id", "ngay"),
                                 ["request_id", "line_no"]) \
        .join(lots, "lot_id") \
        .select("request_id", "voucher_id", "line_no", "lot_id", "drug_id", "lot_no", "expiry", "store_id",
                "cabinet_id", F.col("taken").alias("quantity"), "price", "insured_price", "cost",
                (F.col("taken") * F.col("price")).cast("decimal(18,4)").alias("amount"),
                "morning", "midday", "afternoon", "evening", F.col("doctor_id").alias("staff_id"),
                F.col("ngay").alias("issued_at"), F.lit("xbb").alias("movement"), F.lit(1).alias("from_emr"))
    stored = voucher_lines.where(live()).select("voucher_id").distinct().withColumn("_stored", F.lit(True))
    vid = reqs.where(F.col("kind") == "prescription").select("request_id", code("PresCode").alias("voucher_id"))
    out = verdicts.join(vid, "request_id", "left").join(stored, "voucher_id", "left") \
        .join(versions.select("request_id", "replaced_by"), "request_id", "left") \
        .join(new_lines.drop("voucher_id"), "request_id", "left")
    replaces = F.col("_stored").isNotNull() & (F.col("status") == "success")
    return out.select("request_id", "seq", "voucher_id", "status", "rule", replaces.alias("replaces_earlier"), "replaced_by",
                      *[c for c in new_lines.columns if c not in ("request_id", "voucher_id")])


def merge_service_orders(reqs, stays, services_df, treatments_df, service_orders, patients,
                         as_of_time: str = "08:00:00", laygiadan: int = 0, laygiadv: int = 0) -> DataFrame:
    """Verdict per service-order request and the line changes that make the order match it.

    An accepted request wants its merged lines and their child services, priced.
    The stored live lines of its stay and order are matched to them by service,
    in order of time, paid and performed lines first.  Matches are updated
    ('update'), other wanted lines are inserted ('insert') with ``from_emr`` 1, and
    other stored lines are soft-deleted ('delete') unless paid or performed.
    """
    from pyspark.sql.window import Window

    verdicts = service_order_verdicts(reqs, stays, services_df, treatments_df, service_orders, patients)
    ensure_checkpoint_dir_for(reqs.sparkSession)
    verdicts = verdicts.checkpoint(eager=True)  # read twice below
    ok = verdicts.where(F.col("status") == "success").select("request_id")
    r = reqs.where(F.col("kind") == "service-order").join(ok, "request_id", "left_semi")
    wanted = services.priced(services.wanted_lines(r, services_df, patients, as_of_time), stays, services_df,
                             laygiadan, laygiadv).withColumnRenamed("from_date", "ordered_at")
    amount = (F.coalesce("unit_price", F.lit(0)) * F.col("quantity")).cast("decimal(18,4)")
    place = F.row_number().over(Window.partitionBy("request_id", "service_id").orderBy("ordered_at", "is_hi", "is_service"))
    wanted = wanted.withColumn("amount", amount).withColumn("place", place).checkpoint(eager=True)  # read twice, too
    locked = F.coalesce((F.col("paid") == 1) | (F.col("execution_state") == 1), F.lit(False))
    stored = service_orders.where(live()).select(F.upper("patient_id").alias("patient_id"), "visit_id", "record_id",
                                                 "order_id", "service_id", "line_id", locked.alias("locked"),
                                                 F.col("ordered_at").alias("stored_at"))
    orders = wanted.select("request_id", *services.STAY_KEY, "order_id").distinct()
    place = F.row_number().over(Window.partitionBy("request_id", "service_id")
                                .orderBy(F.desc("locked"), "stored_at", "line_id"))
    stored_of = stored.join(orders, [*services.STAY_KEY, "order_id"]).drop(*services.STAY_KEY).withColumn("place", place)
    changes = wanted.join(stored_of, ["request_id", "order_id", "service_id", "place"], "full_outer") \
        .where(F.col("quantity").isNotNull() | ~F.col("locked")) \
        .select("request_id", "order_id", "service_id", "line_id", "quantity", "ordered_at", "is_hi", "is_child",
                "unit_price", "surcharge", "amount",
                F.when(F.col("quantity").isNull(), "delete")
                .when(F.col("line_id").isNull(), "insert").otherwise("update").alias("action"))
    return verdicts.join(changes, "request_id", "left")


def _echo_with_mapping_ids(bodies):
    """Request bodies with ``MappingID`` set on each ``ParaClinRequests`` entry.

    ``MappingID`` is the entry's ``PCReqDltVoucherNo``, or '' when that is
    missing, null, empty, 0 or false.  Every other value keeps its JSON type.
    Runs on Arrow batches (a pandas UDF); a body that does not parse is
    returned unchanged.
    """
    import json

    def echo(text):
        if text is None:
            return None
        try:
            body = json.loads(text)
        except ValueError:
            return text
        if isinstance(body, dict) and isinstance(body.get("ParaClinRequests"), list):
            body["ParaClinRequests"] = [
                {**e, "MappingID": e.get("PCReqDltVoucherNo") or ""} if isinstance(e, dict) else e
                for e in body["ParaClinRequests"]]
        return json.dumps(body, ensure_ascii=False)

    return bodies.map(echo)


def inbox_log(verdicts: DataFrame, inbox: DataFrame) -> DataFrame:
    """Each request with ``processed`` from its verdict and the response it gets.

    A request without a verdict is an error.  The response code is '000' on
    success and '999' otherwise.  A successful
    treatment request is answered with its own body, each ordered service
    carrying a ``MappingID`` (``response_body``); other requests get none.
    """
    echo = F.pandas_udf(_echo_with_mapping_ids, "string")
    j = inbox.join(verdicts.select("request_id", "status", "rule"), "request_id", "left")
    status = F.coalesce(F.col("status"), F.when(F.from_json("body", "map<string,string>").isNull(), "error"),
                        F.lit("error"))
    treatment_ok = F.col("path").endswith("/treatment") & (status == "success")
    return j.select("request_id", "seq", "received_at", "path", (status == "success").alias("processed"),
                    F.when(status == "success", "000").otherwise("999").alias("response_code"),
                    status.alias("status"), "rule",
                    F.when(treatment_ok, echo(F.when(treatment_ok, F.col("body")))).alias("response_body"))


def reject_log(verdicts: DataFrame, inbox: DataFrame) -> DataFrame:
    """Raw prescription requests that hit a missing sheet, a shortage or an exception."""
    pres = inbox.where(F.col("path").endswith("/prescription"))
    parsed = pres.select("request_id", F.from_json("body", "map<string,string>").isNotNull().alias("ok"))
    bad = verdicts.where(F.col("rule").isin("sheet", "stock")).select("request_id", "rule")
    exceptions = parsed.where(~F.col("ok")).select("request_id", F.lit("exception").alias("rule"))
    reasons = bad.unionByName(exceptions)
    return pres.join(reasons, "request_id").select(
        "request_id", "seq", "received_at", F.col("rule").alias("reason"), "body")
