"""Clinical documents: one nested document per stay, visit, sheet, voucher or order.

Every builder answers for all keys at once.  Nested arrays are built with
``collect_list`` of structs inside a bounded group (one voucher's lines, one
order's lines) and sorted with ``array_sort``, so their order is stable; the
diagnosis list of a sheet is built from its own columns with array functions
and needs no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.columns import QTY, leading_int, live, nonempty

STAY_KEY = ["patient_id", "visit_id", "record_id"]


def discharge_inpatient(stays: DataFrame, service_orders: DataFrame, services: DataFrame) -> DataFrame:
    """Discharge summary for every discharged, live inpatient stay.

    ``TreatmentDays`` counts calendar days including both ends; ``IsSurgery``
    is true when the stay has a live line of a surgery or procedure service
    (type PT or TT).  ``ICD`` is the main and secondary codes joined by a comma
    (NULL when either is NULL).
    """
    surgical = services.where(F.col("type_id").isin("PT", "TT")).select("service_id")
    surgery_stays = (service_orders.where(live())
                     .join(surgical, "service_id", "left_semi")
                     .select(*STAY_KEY).distinct()
                     .withColumn("IsSurgery", F.lit(True)))
    discharged = stays.where((F.col("inpatient") == 1) & (F.col("discharged") > 0) & live())
    out = discharged.join(surgery_stays, STAY_KEY, "left")
    return out.select(
        "record_id", "patient_id", "visit_id",
        F.col("discharged_at").alias("DischargeDate"),
        (F.datediff(F.to_date("discharged_at"), F.to_date("admitted_at")) + 1).cast("int").alias("TreatmentDays"),
        F.coalesce(F.col("IsSurgery"), F.lit(False)).alias("IsSurgery"),
        F.concat(F.col("icd"), F.lit(","), F.col("icd_secondary")).alias("ICD"),
        F.col("outcome_id").cast("int").alias("OutcomeCode"))


DIAG = "struct<OrderNum:int,DiagnosisICDCode:string,DiagnosisICDName:string,DiagnosisType:int,IsMain:boolean>"


def diagnosis_list(icd="icd", diagnosis="diagnosis", icd_secondary="icd_secondary",
                   diagnosis_secondary="diagnosis_secondary", icd_traditional="icd_traditional",
                   diagnosis_traditional="diagnosis_traditional") -> Column:
    """Ordered diagnosis entries of one row's six diagnosis columns.

    Main first; then each non-empty secondary code paired with the name at
    the same position of the secondary names ('' when missing, extra names
    dropped); then the traditional pair when its name is non-empty.
    """
    main = F.struct(F.col(icd).alias("code"), F.col(diagnosis).alias("name"),
                    F.lit(1).alias("type"), F.lit(True).alias("main"))
    codes = F.split(F.col(icd_secondary), ";")
    names = F.split(F.col(diagnosis_secondary), ";")
    paired = F.transform(codes, lambda c, i: F.struct(
        c.alias("code"), F.coalesce(F.get(names, i), F.lit("")).alias("name"),
        F.lit(1).alias("type"), F.lit(False).alias("main")))
    secondary = F.coalesce(F.filter(paired, lambda e: e["code"] != ""),
                           F.array().cast(f"array<{main_type()}>"))
    trad = F.when(nonempty(diagnosis_traditional), F.array(F.struct(
        F.col(icd_traditional).alias("code"), F.col(diagnosis_traditional).alias("name"),
        F.lit(2).alias("type"), F.lit(False).alias("main")))).otherwise(
        F.array().cast(f"array<{main_type()}>"))
    allx = F.concat(F.array(main), secondary, trad)
    return F.transform(allx, lambda e, i: F.struct(
        (i + 1).cast("int").alias("OrderNum"), e["code"].alias("DiagnosisICDCode"),
        e["name"].alias("DiagnosisICDName"), e["type"].cast("int").alias("DiagnosisType"),
        e["main"].alias("IsMain")))


def main_type() -> str:
    return "struct<code:string,name:string,type:int,main:boolean>"


def blood_pressure(c: str = "blood_pressure") -> tuple[Column, Column]:
    """(systolic, diastolic) from text like '120/80': leading digits of each side."""
    bp = F.col(c)
    has_slash = F.coalesce(F.instr(bp, "/") > 0, F.lit(False))
    sys_ = F.when(has_slash, leading_int(F.split_part(bp, F.lit("/"), F.lit(1)))).otherwise(0)
    dia = F.when(has_slash, leading_int(F.split_part(bp, F.lit("/"), F.lit(2)))).otherwise(0)
    return sys_.cast("int"), dia.cast("int")


def treatment_sheet_doc(treatments: DataFrame) -> DataFrame:
    """Treatment-sheet document per sheet: ordered diagnoses and vital signs."""
    sys_, dia = blood_pressure()
    return treatments.select(
        "sheet_id", "record_id", "noted_at",
        diagnosis_list().alias("Diagnosis"),
        sys_.alias("Systolic"), dia.alias("Diastolic"))


def _first_by(key: list[str], order: list[str], df: DataFrame, value_cols: list[str]) -> DataFrame:
    """Per key, the values of the row that sorts first by ``order`` (a grouped min)."""
    ordered = F.struct(*[F.col(c) for c in order], *[F.col(c).alias("_v_" + c) for c in value_cols])
    g = df.groupBy(*key).agg(F.min(ordered).alias("_first"))
    return g.select(*key, *[F.col("_first._v_" + c).alias(c) for c in value_cols])


def dose_columns() -> tuple[Column, Column, Column]:
    """(TimePerDay, OriDispenseQty, DoseQty) of the four dose slots."""
    slots = [F.col(c) for c in ("morning", "midday", "afternoon", "evening")]
    positive = [F.coalesce(s > 0, F.lit(False)) for s in slots]
    times = sum((F.when(p, 1).otherwise(0) for p in positive), F.lit(0))
    total = sum((F.when(p, s).otherwise(F.lit(0).cast(QTY)) for p, s in zip(positive, slots)),
                F.lit(0).cast(QTY))
    all_equal = F.coalesce(slots[0].isNotNull() & (slots[0] == slots[1]) & (slots[1] == slots[2])
                           & (slots[2] == slots[3]), F.lit(False))
    dose = F.when(all_equal, slots[0]).otherwise(F.lit(0).cast(QTY))
    return times.cast("int"), total.cast(QTY), dose.cast(QTY)


def line_code() -> Column:
    """Drug, lot, expiry and whole-number cost with non-alphanumerics removed."""
    raw = F.concat(F.col("drug_id"), F.col("lot_no"), F.col("expiry"),
                   F.round(F.col("cost"), 0).cast("decimal(18,0)").cast("string"))
    return F.regexp_replace(raw, "[^A-Za-z0-9]", "")


def prescription_doc(voucher_lines: DataFrame, stays: DataFrame) -> DataFrame:
    """Prescription document per voucher with live lines nested by line number."""
    lines = voucher_lines.where(live())
    header = _first_by(["voucher_id"], ["line_no", "line_id"], lines,
                       ["patient_id", "record_id", "voucher_date", "days"])
    header = header.join(stays.select("patient_id", "record_id"), ["patient_id", "record_id"], "left_semi")
    times, total, dose = dose_columns()
    items = lines.select(
        "voucher_id",
        F.struct(F.col("line_no"), F.col("line_id"), F.struct(
            F.col("line_no").cast("int").alias("LineNo"), F.col("drug_id").alias("DrugCode"),
            F.col("quantity").cast(QTY).alias("Quantity"), times.alias("TimePerDay"),
            total.alias("OriDispenseQty"), dose.alias("DoseQty"),
            line_code().alias("PresDtlCode")).alias("doc")).alias("item"))
    nested = items.groupBy("voucher_id").agg(
        F.transform(F.array_sort(F.collect_list("item")), lambda x: x["doc"]).alias("Lines"))
    to_date = F.when(F.col("days") > 1, F.date_add(F.col("voucher_date"), F.col("days"))) \
        .otherwise(F.col("voucher_date"))
    return header.join(nested, "voucher_id").select(
        "voucher_id", "patient_id", "record_id", "voucher_date", to_date.alias("ToDate"), "Lines")


def service_order_doc(service_orders: DataFrame, treatments: DataFrame, stays: DataFrame) -> DataFrame:
    """Service-order document per (order, period) with the sheet's doctor."""
    key = ["order_id", "period_year", "period_month"]
    lines = service_orders.where(live())
    payer = stays.select(*STAY_KEY, "payer_id")
    lines = lines.join(payer, STAY_KEY, "left")
    is_hi = ~(F.coalesce(F.col("self_pay") == 1, F.lit(False))
              | F.coalesce(F.col("covered") == 0, F.lit(False))
              | F.coalesce(F.col("payer_id") == "06", F.lit(False)))
    items = lines.select(*key, F.struct(F.col("line_id"), F.struct(
        F.col("service_id").alias("ServiceCode"), F.col("quantity").cast(QTY).alias("Quantity"),
        F.col("ordered_at").alias("OrderedAt"), is_hi.alias("isHI")).alias("doc")).alias("item"),
        "patient_id", "record_id", "sheet_id", "line_id")
    first = F.min(F.struct("line_id", "patient_id", "record_id", "sheet_id"))
    nested = items.groupBy(*key).agg(
        first.alias("first"),
        F.transform(F.array_sort(F.collect_list("item")), lambda x: x["doc"]).alias("Lines"))
    doctors = treatments.select("sheet_id", F.col("staff_id").alias("DoctorCode"))
    nested = nested.withColumn("sheet_id", F.col("first.sheet_id"))
    out = nested.join(doctors, "sheet_id", "left")
    return out.select(*key, F.col("first.patient_id").alias("patient_id"),
                      F.col("first.record_id").alias("record_id"), "DoctorCode", "Lines")


def _patient_struct(prefix: str = "p") -> Column:
    def p(c):
        return F.col(f"{prefix}.{c}")
    return F.struct(
        p("patient_id").alias("PatientCode"),
        F.concat(p("family_name"), F.lit(" "), p("given_name")).alias("FullName"),
        p("birth_date").alias("BirthDate"),
        p("sex").alias("Sex"),
        F.trim(p("national_id")).alias("NationalID"),
        p("ward_id").alias("WardCode"),
        F.upper(p("country_id")).alias("CountryCode"),
        p("ethnic_id").alias("EthnicCode"),
        p("occupation_id").alias("OccupationCode"),
        p("phone").alias("Phone"))


def _age_flags(birth: Column, at: Column) -> tuple[Column, Column]:
    """(MonthAge, DayAge): 1 when the patient is under one year, resp. one month, old at ``at``."""
    months = F.months_between(F.to_date(at), birth)
    return (F.when(months < 12, 1).otherwise(0).cast("int"),
            F.when(months < 1, 1).otherwise(0).cast("int"))


def admission_inpatient(stays: DataFrame, patients: DataFrame, departments: DataFrame,
                        staff: DataFrame) -> DataFrame:
    """Admission document per live inpatient stay.

    Nests the patient (name, birth date, sex, identity, address codes) and
    the admission: department and its name, room, bed, time, admitting
    doctor and name, payer and card, and the diagnosis with the ICD list as
    ``main;secondary``.  Age flags mark infants under a year or a month.
    """
    s = stays.where((F.col("inpatient") == 1) & live()).alias("s")
    p = patients.alias("p")
    d = departments.select(F.col("dept_id").alias("d_id"), F.col("name").alias("dept_name"))
    st = staff.select(F.col("staff_id").alias("doc_id"),
                      F.concat(F.col("family_name"), F.lit(" "), F.col("given_name")).alias("doctor_name"))
    j = s.join(p, F.col("s.patient_id") == F.col("p.patient_id"), "left") \
        .join(d, F.col("s.dept_id") == F.col("d_id"), "left") \
        .join(st, F.col("s.admitting_staff_id") == F.col("doc_id"), "left")
    month_age, day_age = _age_flags(F.col("p.birth_date"), F.col("s.admitted_at"))
    return j.select(
        F.col("s.record_id").alias("record_id"), F.col("s.patient_id").alias("patient_id"),
        F.col("s.visit_id").alias("visit_id"),
        _patient_struct().alias("Patient"),
        F.struct(
            F.col("s.dept_id").alias("DepartmentCode"), F.col("dept_name").alias("DepartmentName"),
            F.col("s.room_id").alias("RoomCode"), F.col("s.bed_id").alias("BedNo"),
            F.col("s.admitted_at").alias("AdmissionDate"),
            F.col("s.admitting_staff_id").alias("DoctorCode"), F.col("doctor_name").alias("DoctorName"),
            F.col("s.payer_id").alias("PayerCode"), F.col("s.card_no").alias("CardNo"),
            F.col("s.admission_state").alias("AdmissionState"),
            F.concat(F.col("s.icd"), F.lit(";"), F.col("s.icd_secondary")).alias("ICD"),
            F.col("s.diagnosis").alias("Diagnosis")).alias("AdmissionInformation"),
        month_age.alias("MonthAge"), day_age.alias("DayAge"))


def admission_outpatient(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Admission document per live outpatient visit record.

    ``IsOutPatient`` is 2 when the visit has no record number, 1 for an
    outpatient record (prefix ``N``), else NULL.  The room is the visit's.
    """
    s = stays.where((F.col("inpatient") == 0) & live()).alias("s")
    j = s.join(patients.alias("p"), F.col("s.patient_id") == F.col("p.patient_id"), "left")
    rec = F.col("s.record_id")
    flag = F.when(rec.isNull(), 2).when(rec.startswith("N"), 1).cast("int")
    month_age, day_age = _age_flags(F.col("p.birth_date"), F.col("s.admitted_at"))
    return j.select(
        F.col("s.record_id").alias("record_id"), F.col("s.patient_id").alias("patient_id"),
        F.col("s.visit_id").alias("visit_id"), _patient_struct().alias("Patient"),
        F.col("s.dept_id").alias("DepartmentCode"), F.col("s.room_id").alias("RoomCode"),
        F.col("s.admitted_at").alias("AdmissionDate"), F.col("s.payer_id").alias("PayerCode"),
        F.col("s.card_no").alias("CardNo"), flag.alias("IsOutPatient"),
        month_age.alias("MonthAge"), day_age.alias("DayAge"))


def transfer_inpatient(stays: DataFrame, treatments: DataFrame) -> DataFrame:
    """Latest department move per inpatient stay, with the stay's move count.

    Moves are read from the stay's live treatment sheets in time order: each
    sheet written in a different department than the previous one is a
    move.  The window is per stay, so each sort is one stay's sheets.
    """
    from pyspark.sql.window import Window

    sheets = treatments.where(live()).select(*STAY_KEY, "sheet_id", "noted_at", "dept_id", "bed_id", "staff_id")
    w = Window.partitionBy(*STAY_KEY).orderBy("noted_at", "sheet_id")
    moves = sheets.withColumn("from_dept", F.lag("dept_id").over(w)) \
        .where(F.col("from_dept").isNotNull() & (F.col("from_dept") != F.col("dept_id")))
    per_stay = moves.groupBy(*STAY_KEY).agg(
        F.count(F.lit(1)).cast("int").alias("OrderNum"),
        F.max(F.struct("noted_at", "sheet_id", "from_dept", "dept_id", "bed_id", "staff_id")).alias("m"))
    inpatient = stays.where((F.col("inpatient") == 1) & live()).select(*STAY_KEY, "icd", "diagnosis")
    return per_stay.join(inpatient, STAY_KEY).select(
        "record_id", "patient_id", "visit_id", "OrderNum",
        F.col("m.noted_at").alias("TransferDate"), F.col("m.from_dept").alias("FromDepartmentCode"),
        F.col("m.dept_id").alias("ToDepartmentCode"), F.col("m.bed_id").alias("BedNo"),
        F.col("m.staff_id").alias("DoctorCode"), F.col("icd").alias("ICD"),
        F.col("diagnosis").alias("Diagnosis"))


def discharge_outpatient(stays: DataFrame) -> DataFrame:
    """Discharge document per live outpatient visit.

    The time is the close-out time recorded on the visit, else 23:59 on
    the registration day.  Days, result and discharge type are 1.
    ``AdmissionCode`` is blank when the visit has a record number.
    """
    s = stays.where((F.col("inpatient") == 0) & live())
    end_of_day = F.to_timestamp_ntz(F.concat(F.date_format("admitted_at", "yyyy-MM-dd"), F.lit(" 23:59:00")))
    when = F.when(F.col("discharged") > 0, F.col("discharged_at")).otherwise(end_of_day)
    diagnosis = F.concat_ws(";", F.col("diagnosis"), F.when(F.col("diagnosis_secondary") != "",
                                                            F.col("diagnosis_secondary")))
    return s.select(
        "record_id", "patient_id", "visit_id",
        F.when(F.col("record_id").isNotNull(), F.lit("")).otherwise(F.col("visit_id")).alias("AdmissionCode"),
        F.coalesce(when, end_of_day).alias("DischargeDate"),
        F.lit(1).alias("TreatmentDays"), F.lit(1).alias("TreatmentResult"), F.lit(1).alias("DischargeType"),
        F.concat(F.col("icd"), F.lit(";"), F.col("icd_secondary")).alias("ICD"),
        F.regexp_replace(F.regexp_replace(diagnosis, "^;+", ""), ";+$", "").alias("Diagnosis"))


def imaging_result_doc(reqs: DataFrame, service_orders: DataFrame, staff: DataFrame,
                       services: DataFrame) -> DataFrame:
    """Imaging result document: the matched order line, service name, three times, performer.

    The order line is the live line of the stay with the requested service
    ordered at the requested time (the time is part of the match).  The
    performer and reporter are looked up by staff code; their licence
    number is trimmed and a blank licence is reported as NULL.
    """
    from wardflow.functions.columns import blank_to_null, to_ts
    from wardflow.sources.requests import code

    r = reqs.where(F.col("kind") == "imaging-result").select(
        "request_id", *STAY_KEY, code("MedSerCode").alias("service_id"),
        to_ts(F.col("body_map").getItem("NgayChiDinh")).alias("ordered_at"),
        to_ts(F.col("body_map").getItem("NgayThucHien")).alias("performed_at"),
        to_ts(F.col("body_map").getItem("NgayKetQua")).alias("reported_at"),
        code("MaNhanVienThucHien").alias("performer_id"), code("MaNhanVienTraKQ").alias("reporter_id"),
        F.col("body_map").getItem("KetLuan").alias("Conclusion"))
    lines = service_orders.where(live()).select(
        F.upper("patient_id").alias("patient_id"), "visit_id", "record_id", "service_id", "ordered_at",
        "order_id", "line_id")
    first = lines.groupBy(*STAY_KEY, "service_id", "ordered_at").agg(
        F.min(F.struct("line_id", "order_id")).alias("o"))
    names = services.select("service_id", F.trim("name").alias("service_name"))
    people = staff.select("staff_id", F.concat(F.col("family_name"), F.lit(" "), F.col("given_name")).alias("nm"),
                          blank_to_null("licence_no").alias("lic"))
    perf = people.select(F.col("staff_id").alias("performer_id"), F.col("nm").alias("PerformerName"),
                         F.col("lic").alias("PerformerLicence"))
    rep = people.select(F.col("staff_id").alias("reporter_id"), F.col("nm").alias("ReporterName"),
                        F.col("lic").alias("ReporterLicence"))
    j = r.join(first, [*STAY_KEY, "service_id", "ordered_at"], "left").join(names, "service_id", "left") \
        .join(perf, "performer_id", "left").join(rep, "reporter_id", "left")
    fmt = "yyyy-MM-dd'T'HH:mm:ss"
    return j.select(
        "request_id", "record_id", "patient_id", F.col("o.order_id").alias("OrderCode"),
        F.col("o.line_id").alias("OrderLineId"), F.col("service_id").alias("ServiceCode"),
        F.col("service_name").alias("ServiceName"),
        F.date_format("ordered_at", fmt).alias("OrderedAt"), F.date_format("performed_at", fmt).alias("PerformedAt"),
        F.date_format("reported_at", fmt).alias("ReportedAt"),
        F.col("performer_id").alias("PerformerCode"), "PerformerName", "PerformerLicence",
        F.col("reporter_id").alias("ReporterCode"), "ReporterName", "ReporterLicence", "Conclusion")


def lab_result_doc(service_orders: DataFrame, services: DataFrame, patients: DataFrame) -> DataFrame:
    """Lab result rows: one per live lab line, plus one blank row per parent panel.

    The tables carry no measured values, so each row reports the test with
    its unit fallback ('' when unknown) and a reference range for the
    patient's sex, ``0-0`` when none applies.  A panel whose child tests
    were ordered gets one header row with no value (``is_panel`` true).
    """
    labs = services.where(F.col("type_id") == "XN").select("service_id", "parent_id", F.trim("name").alias("name"))
    lines = service_orders.where(live()).join(labs, "service_id") \
        .join(patients.select("patient_id", "sex"), "patient_id", "left")
    rows = lines.select(
        "order_id", "line_id", "patient_id", "record_id", "service_id", "parent_id", "name",
        F.lit("").alias("unit"),
        F.when(F.col("sex") == 1, F.lit("0-0")).when(F.col("sex") == 0, F.lit("0-0")).otherwise("0-0").alias("range"),
        F.lit(False).alias("is_panel"))
    panels = lines.where(F.col("parent_id").isNotNull()).select(
        "order_id", "patient_id", "record_id", F.col("parent_id").alias("service_id")).distinct() \
        .join(labs.select("service_id", "name"), "service_id", "left") \
        .select("order_id", F.lit(None).cast("bigint").alias("line_id"), "patient_id", "record_id",
                "service_id", F.lit(None).cast("string").alias("parent_id"), "name",
                F.lit("").alias("unit"), F.lit("").alias("range"), F.lit(True).alias("is_panel"))
    return rows.unionByName(panels)
