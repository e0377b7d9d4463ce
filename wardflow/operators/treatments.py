"""Treatment-sheet requests: diagnosis folding, roll-up to stays, signatures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import live
from wardflow.sources.requests import code, entries

STAY_KEY = ["patient_id", "visit_id", "record_id"]


def _name(e: Column) -> Column:
    return F.coalesce(e["DiagnosisDesc"], F.trim(e["DiagnosisICDName"]))


def _is_true(c: Column) -> Column:
    return F.coalesce(F.lower(F.trim(c)).isin("true", "1"), F.lit(False))


def folded_diagnoses(diagnosis_json: Column) -> Column:
    """Six stored diagnosis columns, as a struct, from a request's ``Diagnosis`` list.

    The last type-2 entry is the traditional diagnosis; of the rest, the last
    main entry is the main diagnosis and the non-main entries, in order, are
    the ';'-joined secondary codes and names.
    """
    es = F.from_json(diagnosis_json, "array<map<string,string>>")
    trad = F.try_element_at(F.filter(es, lambda e: F.coalesce(e["DiagnosisType"].try_cast("int") == 2,
                                                                F.lit(False))), F.lit(-1))
    others = F.filter(es, lambda e: ~F.coalesce(e["DiagnosisType"].try_cast("int") == 2, F.lit(False)))
    main = F.try_element_at(F.filter(others, lambda e: _is_true(e["IsMain"])), F.lit(-1))
    sec = F.filter(others, lambda e: ~_is_true(e["IsMain"]))
    has_sec = F.coalesce(F.size(sec) > 0, F.lit(False))
    return F.struct(
        main["DiagnosisICDCode"].alias("icd"), _name(main).alias("diagnosis"),
        F.when(has_sec, F.array_join(F.transform(sec, lambda e: e["DiagnosisICDCode"]), ";")).alias("icd_secondary"),
        F.when(has_sec, F.array_join(F.transform(sec, _name), ";")).alias("diagnosis_secondary"),
        trad["DiagnosisICDCode"].alias("icd_traditional"), _name(trad).alias("diagnosis_traditional"))


def fold_diagnoses(reqs: DataFrame) -> DataFrame:
    """One row per treatment request with its six diagnosis columns."""
    r = reqs.where(F.col("kind") == "treatment")
    return r.select("request_id", folded_diagnoses(F.col("body_map").getItem("Diagnosis")).alias("d")) \
        .select("request_id", "d.*")


def roll_up_stay(reqs: DataFrame, stays: DataFrame) -> DataFrame:
    """Per live stay, the doctor, bed and main diagnosis of its last received sheet.

    "Last" is the highest arrival ``seq``, not the latest sheet date.  The
    winner per stay is a grouped ``max_by``, a partial aggregate.
    """
    r = reqs.where(F.col("kind") == "treatment").select(
        "request_id", "seq", *STAY_KEY,
        code("TreatmentDoctorCode").alias("staff_id"), code("BedNo").alias("bed_id"),
        folded_diagnoses(F.col("body_map").getItem("Diagnosis"))["icd"].alias("icd"))
    known = stays.where(live()).select(F.upper("patient_id").alias("patient_id"), "visit_id",
                                       "record_id").distinct()
    r = r.join(known, STAY_KEY, "left_semi")
    last = r.groupBy("record_id").agg(
        F.max_by(F.struct("request_id", "staff_id", "bed_id", "icd"), F.col("seq")).alias("w"))
    return last.select("record_id", "w.request_id", "w.staff_id", "w.bed_id", "w.icd")


def stays_after_roll_up(stays: DataFrame, rolled: DataFrame) -> DataFrame:
    """The stays snapshot with rolled-up doctor, bed and diagnosis written back."""
    j = stays.join(rolled.select("record_id", F.col("staff_id").alias("_staff"),
                                 F.col("bed_id").alias("_bed"), F.col("icd").alias("_icd")),
                   "record_id", "left")
    out = j.withColumn("admitting_staff_id", F.coalesce("_staff", "admitting_staff_id")) \
        .withColumn("bed_id", F.coalesce("_bed", "bed_id")) \
        .withColumn("icd", F.coalesce("_icd", "icd"))
    return out.select(*stays.columns)


def sign_treatment_sheets(reqs: DataFrame, treatments: DataFrame) -> DataFrame:
    """Verdict per sign-sheet request: success when its sheet exists for that stay."""
    r = reqs.where(F.col("kind") == "sign-sheet").select(
        "request_id", "seq", "sheet_id", "patient_id", "record_id",
        F.col("body_map").getItem("SignStatus").try_cast("int").alias("sign"))
    sheets = treatments.select("sheet_id", F.upper(F.trim("patient_id")).alias("patient_id"),
                               "record_id").distinct()
    hit = r.join(sheets.withColumn("_hit", F.lit(True)), ["sheet_id", "patient_id", "record_id"], "left")
    ok = F.coalesce(F.col("_hit"), F.lit(False))
    return hit.select("request_id", "sheet_id", F.when(ok, "success").otherwise("error").alias("status"),
                      F.when(ok, F.col("sign")).cast("int").alias("sign_status"))


def treatments_after_signing(reqs: DataFrame, treatments: DataFrame) -> DataFrame:
    """Treatments snapshot with each signed sheet's status from its highest-seq request."""
    verdicts = sign_treatment_sheets(reqs, treatments).where(F.col("status") == "success")
    seqs = reqs.select("request_id", "seq")
    last = verdicts.join(seqs, "request_id").groupBy("sheet_id").agg(
        F.max_by("sign_status", "seq").alias("_sign"))
    j = treatments.join(last.withColumn("_signed", F.lit(True)), "sheet_id", "left")
    return j.withColumn("sign_status", F.when(F.col("_signed"), F.col("_sign"))
                        .otherwise(F.col("sign_status"))).select(*treatments.columns)


def assign_beds(reqs: DataFrame, beds: DataFrame, stays: DataFrame) -> DataFrame:
    """Beds after treatment requests are applied in arrival order.

    For each inpatient request naming a bed: the patient's other beds in the
    department are freed, then the named bed is claimed if nobody else holds
    it.  One row per usable bed: its final holder and the request that last
    claimed it (NULL when no request did).

    A bed's history depends only on the requests of the patients who ever
    hold it: its first holder and everyone who asks for it.  So each request
    is sent to every bed its patient could hold in that department (a keyed
    join on department and patient), and each bed folds its own events in
    ``seq`` order.  Rows are partitioned by bed and sorted within partitions,
    and one streaming pass folds each bed in turn: no group is held in memory
    and a busy bed is just a longer run of rows.
    """
    import pandas as pd

    r = reqs.where(F.col("kind") == "treatment").select(
        "request_id", "seq", "patient_id", "visit_id", "record_id", code("BedNo").alias("named_bed"),
        code("DepartmentCode").alias("dept_id"))
    inpatient = stays.where((F.col("inpatient") == 1) & live()).select(
        F.upper("patient_id").alias("patient_id"), "visit_id", "record_id").distinct()
    r = r.where(F.col("named_bed").isNotNull() & F.col("dept_id").isNotNull()) \
        .join(inpatient, STAY_KEY, "left_semi")
    b = beds.where(F.col("blocked") == 0).select("dept_id", "bed_id", F.upper("patient_id").alias("patient_id"),
                                                 "record_id")
    # A bed's rows may disagree on its holder: the smallest one counts, and none only if all are free.
    b = b.groupBy("dept_id", "bed_id").agg(F.min(F.when(F.col("patient_id").isNotNull(), F.struct(
        "patient_id", "record_id"))).alias("holder")).select("dept_id", "bed_id", "holder.*")
    # Who could ever hold each usable bed: its first holder and every patient naming it.
    could_hold = r.select("dept_id", F.col("named_bed").alias("bed_id"), "patient_id") \
        .unionByName(b.where(F.col("patient_id").isNotNull()).select("dept_id", "bed_id", "patient_id")) \
        .distinct().join(b.select("dept_id", "bed_id"), ["dept_id", "bed_id"], "left_semi")
    events = r.join(could_hold, ["dept_id", "patient_id"]).select(
        "dept_id", "bed_id", "patient_id", "record_id", "seq", "request_id",
        (F.col("named_bed") == F.col("bed_id")).alias("claim"))
    start = b.select("dept_id", "bed_id", "patient_id", "record_id", F.lit(None).cast("bigint").alias("seq"),
                     F.lit(None).cast("bigint").alias("request_id"), F.lit(None).cast("boolean").alias("claim"))
    rows = start.unionByName(events)
    # Each bed's starting row, then its events in arrival order, streamed per partition.
    ordered = rows.repartition("dept_id", "bed_id").sortWithinPartitions(
        "dept_id", "bed_id", F.col("seq").asc_nulls_first(), "request_id")

    def fold(batches):
        key, holder, claimed_by = None, None, None
        done = {"dept_id": [], "bed_id": [], "patient_id": [], "record_id": [], "request_id": []}

        def emit():
            done["dept_id"].append(key[0])
            done["bed_id"].append(key[1])
            done["patient_id"].append(holder[0] if holder else None)
            done["record_id"].append(holder[1] if holder else None)
            done["request_id"].append(claimed_by)

        for pdf in batches:
            for dept, bed, patient, record, seq, request_id, claim in zip(
                    pdf["dept_id"], pdf["bed_id"], pdf["patient_id"], pdf["record_id"], pdf["seq"],
                    pdf["request_id"], pdf["claim"]):
                if (dept, bed) != key:
                    if key is not None:
                        emit()
                    key, claimed_by = (dept, bed), None
                    holder = None if patient is None or pd.isna(patient) else (patient, record)
                    continue
                if claim:
                    if holder is None or holder[0] == patient:
                        holder, claimed_by = (patient, record), int(request_id)
                elif holder is not None and holder[0] == patient:
                    holder = None
            if len(done["dept_id"]) >= 10_000:
                yield _beds_frame(done)
                done = {k: [] for k in done}
        if key is not None:
            emit()
        yield _beds_frame(done)

    return ordered.mapInPandas(fold, BEDS_SCHEMA)


BEDS_SCHEMA = "dept_id string, bed_id string, patient_id string, record_id string, request_id bigint"


def _beds_frame(done: dict):
    import pandas as pd

    return pd.DataFrame({"dept_id": done["dept_id"], "bed_id": done["bed_id"], "patient_id": done["patient_id"],
                         "record_id": done["record_id"],
                         "request_id": pd.array(done["request_id"], dtype="Int64")})


# Sheet columns the ward application may overwrite by sheet id.
PATCHED_COLUMNS = ["blood_pressure", "breath_rate", "temperature", "weight", "pulse", "height", "note"]


def patch_sheet_vitals(treatments_df: DataFrame, patches: DataFrame) -> DataFrame:
    """Treatments snapshot with vitals and the clinical note overwritten by sheet id.

    ``patches`` has ``sheet_id``, ``seq`` (arrival order) and the patched
    columns.  Each patch sets every patched column, NULL included; when
    several patches name one sheet, the last one by ``seq`` wins (a grouped
    ``max_by``, no ordered pass).  ``patched`` tells which sheets changed;
    patches naming no stored sheet change nothing.
    """
    last = patches.groupBy("sheet_id").agg(
        F.max_by(F.struct(*[F.col(c).alias(c) for c in PATCHED_COLUMNS]), F.col("seq")).alias("_p"))
    j = treatments_df.join(last, "sheet_id", "left")
    hit = F.col("_p").isNotNull()
    cols = [F.when(hit, F.col("_p")[c].cast(treatments_df.schema[c].dataType)).otherwise(F.col(c)).alias(c)
            if c in PATCHED_COLUMNS else F.col(c) for c in treatments_df.columns]
    return j.select(*cols, hit.alias("patched"))
