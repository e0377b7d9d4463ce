"""Validation rules over received requests.

Each rule takes the parsed requests (``sources.requests.parsed_requests``)
and the tables it checks against, and returns one row per violation.  Rules
never stop at a first failure and never throw on bad rows: values that do not
parse simply fail the rule.  Lookups are semi and anti joins on equality
keys, so Spark can hash-partition both sides; the only range condition (the
prescriber overlap) is turned into an equi-join on time buckets first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import QTY, live, nonempty, to_date_text, to_ts, utc_wall_clock
from wardflow.operators.treatments import STAY_KEY, folded_diagnoses
from wardflow.sources.request_parts import prescription_lines, service_lines
from wardflow.sources.requests import body_field, code, has_key

ACTIVE_STAY_KINDS = ("treatment", "prescription", "service-order", "imaging-result")


def active_stays(stays: DataFrame) -> DataFrame:
    """Live, undischarged stays keyed by upper-cased patient, visit and record."""
    return stays.where(live() & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)).select(
        F.upper("patient_id").alias("patient_id"), "visit_id", "record_id")


def check_active_stay(reqs: DataFrame, stays: DataFrame) -> DataFrame:
    """Requests whose stay is missing, deleted or discharged.

    Prescriptions match on patient and record only; the other kinds also on
    the visit.  Imaging results without a record number are not checked.
    """
    r = reqs.where(F.col("kind").isin(*ACTIVE_STAY_KINDS)) \
        .where(~((F.col("kind") == "imaging-result") & F.col("record_id").isNull()))
    act = active_stays(stays)
    pres = r.where(F.col("kind") == "prescription").join(
        act.select("patient_id", "record_id").distinct(), ["patient_id", "record_id"], "left_anti")
    other = r.where(F.col("kind") != "prescription").join(
        act, ["patient_id", "visit_id", "record_id"], "left_anti")
    return pres.unionByName(other).select("request_id", "kind", F.lit("stay").alias("rule"))


def check_staff(reqs: DataFrame, staff: DataFrame) -> DataFrame:
    """Request roles naming staff who are unlicensed, inactive or without an account."""
    licensed = staff.where((F.col("status") == "1") & (F.trim("licence_no") != "")) \
        .select(F.col("staff_id").alias("code")).distinct()
    roles = F.when(F.col("kind") == "treatment", F.array(F.lit("TreatmentDoctorCode"))) \
        .when(F.col("kind") == "imaging-result",
              F.array(F.lit("MaNhanVienThucHien"), F.lit("MaNhanVienTraKQ")))
    clinical = reqs.where(F.col("kind").isin("treatment", "imaging-result")) \
        .select("request_id", "body_map", F.explode(roles).alias("role"))
    clinical = clinical.withColumn(
        "code", F.trim(F.try_element_at(F.col("body_map"), F.col("role")))) \
        .withColumn("code", F.when(F.col("code") != "", F.col("code")))
    clinical_bad = clinical.join(licensed, "code", "left_anti").select("request_id", "role", "code")

    with_account = staff.where(F.col("account").isNotNull()).select(F.col("staff_id").alias("cand")).distinct()
    pres = reqs.where(F.col("kind") == "prescription").select(
        "request_id", code("EmployeeCode").alias("code"), code("TreatmentDoctorCode").alias("doctor"))
    cands = pres.select("request_id", F.explode(F.array("code", "doctor")).alias("cand")) \
        .where(F.col("cand").isNotNull())
    ok = cands.join(with_account, "cand", "left_semi").select("request_id").distinct()
    pres_bad = pres.join(ok, "request_id", "left_anti").select(
        "request_id", F.lit("EmployeeCode").alias("role"), "code")
    return clinical_bad.unionByName(pres_bad)


def unknown_service_codes(reqs: DataFrame, services: DataFrame) -> DataFrame:
    """(request_id, kind, code) for each requested service code with no usable service."""
    svc = service_lines(reqs.where(F.col("kind") == "service-order")) \
        .select("request_id", "kind", F.col("service_id").alias("code")).where(F.col("code").isNotNull())
    usable = services.where(F.col("usable") == 1).select(F.col("service_id").alias("code")).distinct()
    return svc.join(usable, "code", "left_anti")


def unknown_drug_codes(reqs: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """(request_id, kind, code) for each prescribed drug code that no stock lot carries."""
    drugs = prescription_lines(reqs.where(F.col("kind") == "prescription")) \
        .select("request_id", "kind", F.col("drug_id").alias("code")).where(F.col("code").isNotNull())
    known = stock_lots.select(F.col("drug_id").alias("code")).distinct()
    return drugs.join(known, "code", "left_anti")


def check_references(reqs: DataFrame, services: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """Unknown service codes in orders and unknown drug codes in prescriptions."""
    unknown = unknown_service_codes(reqs, services).unionByName(unknown_drug_codes(reqs, stock_lots))
    return unknown.groupBy("request_id", "kind").agg(F.array_sort(F.collect_set("code")).alias("codes"))


def check_required(reqs: DataFrame) -> DataFrame:
    """Treatment requests missing vitals (absent, null, "" or []) or the note."""
    vs = F.col("body_map").getItem("VitalSign")
    bad_vitals = vs.isNull() | (vs == "") | (F.regexp_replace(vs, r"\s", "") == "[]")
    note = F.col("body_map").getItem("Infor")
    bad_note = note.isNull() | (note == "")
    rule = F.when(bad_vitals, "vitals").when(bad_note, "note")
    return reqs.where(F.col("kind") == "treatment") \
        .select("request_id", rule.alias("rule")).where(F.col("rule").isNotNull())


def check_bed(reqs: DataFrame, stays: DataFrame, beds: DataFrame, mode: int = 1) -> DataFrame:
    """Treatment requests whose bed isn't a usable one of the stay's department or, in mode 2, is taken.

    The department is the stay's own; an inpatient sheet must name a bed.  A bed
    is taken when its row names another patient with another record.
    """
    place = stays.select(F.upper("patient_id").alias("patient_id"), "visit_id", "record_id", "dept_id",
                         F.coalesce(F.col("inpatient") == 1, F.lit(False)).alias("inpatient")).distinct()
    r = reqs.where(F.col("kind") == "treatment").select("request_id", *STAY_KEY, code("BedNo").alias("bed_id")).join(place, STAY_KEY)
    other = (F.col("holder") != "") & (F.col("held_record") != "") & (F.col("holder") != F.col("patient_id")) \
        & (F.col("held_record") != F.col("record_id"))
    rows = beds.select("bed_id", "dept_id", (F.coalesce("blocked", F.lit(0)) == 0).alias("usable"),
                       F.upper("patient_id").alias("holder"), F.col("record_id").alias("held_record"))
    found = r.join(rows, ["bed_id", "dept_id"], "left").groupBy("request_id").agg(
        F.max("inpatient").alias("inpatient"), F.coalesce(F.max("usable"), F.lit(False)).alias("usable"), F.max(other).alias("taken"))
    rule = F.when(F.col("inpatient") & ~F.col("usable"), "bed")
    if mode == 2:
        rule = rule.when(F.col("taken"), "taken")
    return found.select("request_id", rule.alias("rule")).where(F.col("rule").isNotNull())


def _pieces(c):
    return F.filter(F.transform(F.split(c, ";"), lambda x: F.trim(x)), lambda x: x != "")


def check_diagnosis_limit(reqs: DataFrame, treatments: DataFrame, limit: int = 5) -> DataFrame:
    """Treatment requests whose stay would exceed ``limit + 1`` distinct diagnosis codes.

    Traditional diagnoses don't count.
    """
    keys = STAY_KEY
    r = reqs.where(F.col("kind") == "treatment")
    sent = r.select(*keys, "request_id", folded_diagnoses(body_field("Diagnosis")).alias("dx"))
    req_codes = sent.select("request_id", F.explode(_pieces(F.concat_ws(";", "dx.icd", "dx.icd_secondary"))).alias("code"))
    stays_of = r.select("request_id", *keys)
    stored = treatments.where(live()).select(
        F.upper("patient_id").alias("patient_id"), "visit_id", "record_id",
        F.concat_ws(";", F.col("icd"), F.col("icd_secondary")).alias("codes"))
    stored = stored.join(stays_of.select(*keys).distinct(), keys, "left_semi")
    stored_codes = stored.select(*keys, F.explode(_pieces(F.col("codes"))).alias("code")).distinct()
    from_sheets = stays_of.join(stored_codes, keys).select("request_id", "code")
    allc = req_codes.select("request_id", "code").unionByName(from_sheets)
    counted = allc.groupBy("request_id").agg(F.countDistinct("code").cast("int").alias("total"))
    return counted.where(F.col("total") > limit + 1)


def check_dates(reqs: DataFrame, stays: DataFrame, period: str | None = None) -> DataFrame:
    """Prescriptions dated outside the working period ``MM/YYYY``; orders dated before admission.

    Without a ``period`` each request's is the month it was received in.  Both
    dates of a prescription count, ``VoucherDate`` and ``Ngay``; an empty ``VoucherDate`` stands for ``Ngay``'s.
    """
    if period is None:
        first = F.to_date(F.trunc(utc_wall_clock("received_at"), "month"))
    else:
        month, year = period.split("/")
        first = F.make_date(F.lit(int(year)), F.lit(int(month)), F.lit(1))
    last = F.last_day(first)
    pres = reqs.where(F.col("kind") == "prescription")
    vd = F.col("body_map").getItem("VoucherDate")
    noted = to_date_text(body_field("Ngay"))
    day = F.when(vd == "", noted).otherwise(to_date_text(vd))
    pres_bad = pres.where(~F.coalesce(day.between(first, last) & noted.between(first, last), F.lit(False))) \
        .select("request_id", F.lit("period").alias("rule"))
    keys = ["patient_id", "visit_id", "record_id"]
    orders = service_lines(reqs.where(F.col("kind") == "service-order"))
    adm = stays.select(F.upper("patient_id").alias("patient_id"), "visit_id", "record_id", "admitted_at")
    early = orders.join(adm, keys).where(F.col("from_date") < F.col("admitted_at")) \
        .select("request_id").distinct().select("request_id", F.lit("before_admission").alias("rule"))
    return pres_bad.unionByName(early)


def check_prescriber_overlap(reqs: DataFrame, voucher_lines: DataFrame, minutes: int = 10,
                             mode: int = 1) -> DataFrame:
    """Each prescription's other live issues by the same doctor within ``minutes``.

    A voucher's time is that of its earliest line by the doctor.  Vouchers are
    put into ``minutes``-wide time slots; a request looks in its own slot and both
    neighbours (an equi-join on doctor and slot), then the exact bound is applied.
    """
    width = max(int(minutes), 1) * 60
    issues = voucher_lines.where(live() & (F.col("movement") == "xbb")).groupBy("voucher_id", "staff_id") \
        .agg(F.min("issued_at").alias("issued_at")).withColumn("slot", F.floor(_epoch_seconds("issued_at") / width))
    r = reqs.where(F.col("kind") == "prescription").select(
        "request_id", code("EmployeeCode").alias("staff_id"),
        code("PresCode").alias("own_voucher"), to_ts(body_field("Ngay")).alias("ngay"))
    r = r.where(F.col("ngay").isNotNull() & F.col("staff_id").isNotNull())
    r = r.withColumn("slot0", F.floor(_epoch_seconds("ngay") / width))
    r = r.select("*", F.explode(F.array(F.col("slot0") - 1, F.col("slot0"), F.col("slot0") + 1)).alias("slot"))
    apart = F.abs(F.timestamp_diff("MICROSECOND", F.col("ngay"), F.col("issued_at")))
    hits = r.join(issues, ["staff_id", "slot"]).where(
        (apart <= F.lit(int(minutes) * 60_000_000)) & ~F.coalesce(F.col("voucher_id") == F.col("own_voucher"), F.lit(False)))
    gap = F.round(apart / F.lit(60_000_000.0)).cast("int")
    status = F.lit("warning" if mode == 1 else "error")
    return hits.select("request_id", "voucher_id", gap.alias("gap"), status.alias("status"))


def _epoch_seconds(c: str):
    """Seconds of a wall-clock timestamp since 1970-01-01, independent of the session zone."""
    return F.timestamp_diff("SECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), F.col(c))


def check_single_source(reqs: DataFrame) -> DataFrame:
    """Prescriptions mixing stores or cabinets within one line-level prescription code."""
    lines = prescription_lines(reqs.where(F.col("kind") == "prescription"))
    per_group = lines.groupBy("request_id", "line_pres_code").agg(
        F.max(F.col("store_id").isNotNull() & F.col("cabinet_id").isNotNull()).alias("both"),
        F.countDistinct("store_id").alias("stores"),
        F.countDistinct("cabinet_id").alias("cabinets"))
    per_req = per_group.groupBy("request_id").agg(
        F.max("both").alias("both"), F.max(F.col("stores") > 1).alias("stores"),
        F.max(F.col("cabinets") > 1).alias("cabinets"))
    rule = F.when(F.col("both"), "both").when(F.col("stores"), "stores").when(F.col("cabinets"), "cabinets")
    return per_req.select("request_id", rule.alias("rule")).where(F.col("rule").isNotNull())


def usable_lots(stock_lots: DataFrame) -> DataFrame:
    """Live lots that may be issued, keyed by pool: (drug, location kind, location, period)."""
    lots = stock_lots.where(live() & (F.coalesce(F.col("priority"), F.lit("")) != "2"))
    kind = F.when(F.col("cabinet_id").isNotNull(), F.lit("cabinet")).otherwise(F.lit("store"))
    return lots.withColumn("location_kind", kind) \
        .withColumn("location_id", F.coalesce(F.col("cabinet_id"), F.col("store_id"))) \
        .withColumn("free", (F.col("on_hand") - F.coalesce(F.col("reserved"), F.lit(0))).cast(QTY))


POOL = ["drug_id", "location_kind", "location_id", "period_year", "period_month"]


def check_stock(reqs: DataFrame, stock_lots: DataFrame) -> DataFrame:
    """Prescription lines asking for more than the free stock of their pool.

    A pool with no lots passes; a quantity that is not a number fails with
    ``free`` NULL.
    """
    lines = prescription_lines(reqs.where(F.col("kind") == "prescription"))
    free = usable_lots(stock_lots).groupBy(*POOL).agg(F.sum("free").cast(QTY).alias("free"))
    joined = lines.join(free, POOL, "left")
    bad_qty = F.col("quantity").isNull()
    fails = bad_qty | (F.col("free").isNotNull() & (F.col("quantity") > F.col("free")))
    return joined.where(fails).select(
        "request_id", "line_no", "drug_id", F.col("quantity").alias("requested"),
        F.when(~bad_qty, F.col("free")).cast(QTY).alias("free"))


def can_cancel_prescription(reqs: DataFrame, stays: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """First reason, in a fixed order, why a prescription may not be voided (NULL: none)."""
    r = reqs.where(F.col("kind") == "void-prescription").select(
        "request_id", "patient_id", "record_id", code("PresCode").alias("voucher_id"))
    st = stays.groupBy(F.upper("patient_id").alias("patient_id"), "record_id").agg(
        F.max(F.coalesce(F.col("discharged") > 0, F.lit(False))).alias("is_discharged"))
    v = voucher_lines.where(live()).groupBy("voucher_id").agg(
        F.max(F.col("dispensed") == 1).alias("printed"), F.max(F.col("paid") == 1).alias("paid"),
        F.max(F.col("edit_state") == 1).alias("editing"),
        F.max(F.col("edit_state") == 4).alias("consolidating"),
        F.max(F.col("edit_state") == 5).alias("consolidated"))
    j = r.join(st, ["patient_id", "record_id"], "left").join(v, "voucher_id", "left")
    warning = F.when(F.coalesce(F.col("is_discharged"), F.lit(False)), "discharged")
    for flag in ("printed", "paid", "editing", "consolidating", "consolidated"):
        warning = warning.when(F.coalesce(F.col(flag), F.lit(False)), flag)
    return j.select("request_id", warning.alias("warning"))
