"""Patients' ways through the hospital: departments by day, transfers, and everything sent about a stay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.functions.columns import live
from wardflow.operators.treatments import STAY_KEY


def _day(name: str) -> Column:
    return F.col(name).cast("date")


def department_days(stays: DataFrame, transfers: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Stretches of days at whose end an inpatient is in one department: ``since`` up to before ``until``.

    The last transfer of a day decides.  Before a stay's first transfer the patient is where that
    transfer starts, and without any in the stay's department.  ``until`` is NULL for a
    stretch that lasts beyond ``last_day`` (default: the latest day of admission).
    """
    end = stays.select(F.max(_day("admitted_at"))).scalar() if last_day is None else F.lit(last_day)
    present = stays.where((F.col("inpatient") == 1) & live()).select(
        *STAY_KEY, "dept_id", _day("admitted_at").alias("admitted"), F.date_add(end, 1).alias("end"),
        F.least(_day("discharged_at"), F.date_add(end, 1)).alias("left")).where("admitted < left")
    order = F.struct("moved_at", "transfer_id")
    moves = transfers.join(present.select(*STAY_KEY), STAY_KEY, "left_semi")
    daily = moves.groupBy(*STAY_KEY, _day("moved_at").alias("since")).agg(F.max_by("to_dept_id", order).alias("dept"))
    first = moves.groupBy(*STAY_KEY).agg(F.min_by("from_dept_id", order).alias("from_dept"))
    start = present.join(first, STAY_KEY, "left").select(*present.columns, F.lit(None).cast("date").alias("since"), F.coalesce("from_dept", "dept_id").alias("dept"))
    later = present.join(daily, STAY_KEY)
    in_order = Window.partitionBy(*STAY_KEY).orderBy(F.col("since").asc_nulls_first())
    parts = start.unionByName(later).withColumn("until", F.least(F.coalesce(F.lead("since").over(in_order), "left"), "left")) \
        .withColumn("since", F.greatest("since", "admitted")).where("since < until")
    # Neighbouring stretches in one department are one.
    parts = parts.withColumn("new", ~F.col("dept").eqNullSafe(F.lag("dept").over(in_order)) | F.lag("since").over(in_order).isNull())
    parts = parts.withColumn("stretch", F.sum(F.col("new").cast("int")).over(in_order))
    return parts.groupBy(*STAY_KEY, "stretch", F.col("dept").alias("dept_id"), "end").agg(F.min("since").alias("since"), F.max("until").alias("until")) \
        .withColumn("until", F.when(F.col("until") < F.col("end"), F.col("until")))


def daily_occupancy(stays: DataFrame, transfers: DataFrame, last_day: dt.date | None = None) -> DataFrame:
    """Inpatients per department at the end of each day, and who came and went since the day before.

    Arrivals and departures are counted first; the patients present are their running
    difference, so the work grows with moves and not with days of stay.
    """
    parts = department_days(stays, transfers, last_day)
    came = parts.select("dept_id", F.col("since").alias("day"), "end", F.lit(1).alias("arrived"), F.lit(0).alias("departed"))
    went = parts.where("until IS NOT NULL").select("dept_id", F.col("until").alias("day"), "end", F.lit(0).alias("arrived"), F.lit(1).alias("departed"))
    changes = came.union(went).groupBy("dept_id", "day", "end").agg(F.sum("arrived").alias("arrived"), F.sum("departed").alias("departed"))
    by_day = Window.partitionBy("dept_id").orderBy("day")
    counts = changes.withColumn("present", F.sum(F.col("arrived") - F.col("departed")).over(by_day)) \
        .withColumn("next", F.coalesce(F.lead("day").over(by_day), "end"))
    quiet = F.when(F.col("present") > 0, F.sequence("day", F.date_sub("next", 1))).otherwise(F.array("day"))
    days = counts.withColumn("changed", F.col("day")).withColumn("day", F.explode(quiet))
    moved = lambda name: F.when(F.col("day") == F.col("changed"), F.col(name)).otherwise(0).cast("bigint").alias(name)
    return days.select("day", "dept_id", "present", moved("arrived"), moved("departed"))


def transfer_outpatient(stays: DataFrame, transfers: DataFrame, exams: DataFrame) -> DataFrame:
    """Transfer document per outpatient visit, from its latest move out of a department that examined the patient."""
    outpatients = stays.where("inpatient = 0").select(*STAY_KEY, "diagnosis")
    moves = transfers.join(outpatients, STAY_KEY)
    examined = exams.groupBy("patient_id", "visit_id", F.col("dept_id").alias("from_dept_id")).agg(F.min("staff_id").alias("doctor"), F.lit(True).alias("usable"))
    j = moves.join(examined, ["patient_id", "visit_id", "from_dept_id"], "left")
    move = F.struct("moved_at", "transfer_id", "from_dept_id", "to_dept_id", "from_room_id", "to_room_id", "doctor")
    docs = j.groupBy(*STAY_KEY).agg(F.count(F.lit(1)).cast("int").alias("OrderNum"), F.max(F.when(F.col("usable"), move)).alias("m"),
                                    F.first("diagnosis").alias("diagnosis")).where("m IS NOT NULL")
    return docs.select(
        "record_id", F.col("visit_id").alias("AdmissionCode"), F.col("m.from_dept_id").alias("OldDepartmentCode"),
        F.col("m.to_dept_id").alias("DepartmentCode"), F.col("m.from_room_id").alias("OldRoomID"), F.col("m.to_room_id").alias("RoomID"),
        F.date_format("m.moved_at", "yyyy-MM-dd HH:mm").alias("TransferDate"), F.lit("Chuyển khoa").alias("TransferNotes"), "OrderNum",
        F.col("diagnosis").alias("Diagnosis"), F.col("m.doctor").alias("TreatmentDoctorCode"), F.lit(2).alias("IsOutPatient"))


# Messages about a stay, in the order in which the record system can take them.
MESSAGE_KINDS = ("admission", "transfer", "sheet", "order", "prescription", "discharge")


def initial_load(stays: DataFrame, transfers: DataFrame, treatments: DataFrame, service_orders: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """Every message that an empty record system needs about each inpatient stay, numbered in sending order."""
    inpatients = stays.where((F.col("inpatient") == 1) & live()).select(*STAY_KEY, "discharged")

    def messages(kind: str, rows: DataFrame, key: Column, at: Column | None = None) -> DataFrame:
        at = F.lit(None) if at is None else at
        return rows.select(*STAY_KEY, F.lit(MESSAGE_KINDS.index(kind)).alias("step"), F.lit(kind).alias("kind"), key.cast("string").alias("doc_key"),
                           at.cast("timestamp_ntz").alias("at"))

    orders = service_orders.where(live()).groupBy(*STAY_KEY, "order_id", "period_year", "period_month").agg(F.min("ordered_at").alias("at"))
    vouchers = voucher_lines.where(live() & F.col("movement").isin("xbb", "tto", "nkt") & (F.col("tag") != "TVT")) \
        .groupBy(*STAY_KEY, "voucher_id").agg(F.min("issued_at").alias("at"))
    stay = F.col("record_id")
    of_tables = [messages("transfer", transfers.select(*STAY_KEY).distinct(), stay),
                 messages("sheet", treatments.where(live()), F.col("sheet_id"), F.col("noted_at")),
                 messages("order", orders, F.concat("order_id", F.lit("|"), "period_year", "period_month"), F.col("at")),
                 messages("prescription", vouchers, F.col("voucher_id"), F.col("at"))]
    rows = of_tables[0]
    for more in of_tables[1:]:
        rows = rows.union(more)
    rows = rows.join(inpatients.select(*STAY_KEY), STAY_KEY, "left_semi") \
        .union(messages("admission", inpatients, stay)).union(messages("discharge", inpatients.where("discharged > 0"), stay))
    place = F.row_number().over(Window.partitionBy(*STAY_KEY).orderBy("step", "at", "doc_key"))
    return rows.select("record_id", place.alias("position"), "kind", "doc_key")
