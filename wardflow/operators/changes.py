"""Change capture: from captured row images to routed events.

The change log holds, per change, the row image before and after it as JSON
text with the information system's column names.  Each image is parsed once
into ``map<string,string>``; values keep their JSON spelling, so numbers and
booleans compare as text.  All transforms here are row-local or keyed joins,
so they run unchanged in batch and inside a streaming ``foreachBatch``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from wardflow.functions.columns import live

IMAGE = T.MapType(T.StringType(), T.StringType())
CHANGED = "map<string,struct<old:string,new:string>>"


def with_images(change_log: DataFrame) -> DataFrame:
    """Adds ``before``, ``after`` (parsed maps) and ``image`` (the row the change is about)."""
    df = change_log.withColumn("before", F.from_json("before_row", IMAGE)) \
        .withColumn("after", F.from_json("after_row", IMAGE))
    image = F.when(F.col("operation") == "INSERT", F.col("after")).otherwise(F.col("before"))
    return df.withColumn("image", image)


def changed_columns(before: Column, after: Column) -> Column:
    """Map of every column whose text differs (NULL-safely) to its old and new value."""
    keys = F.array_distinct(F.concat(F.coalesce(F.map_keys(before), F.array().cast("array<string>")),
                                     F.coalesce(F.map_keys(after), F.array().cast("array<string>"))))
    entries = F.transform(keys, lambda k: F.struct(
        k.alias("key"),
        F.struct(F.try_element_at(before, k).alias("old"),
                 F.try_element_at(after, k).alias("new")).alias("value")))
    differing = F.filter(entries, lambda e: ~e["value"]["old"].eqNullSafe(e["value"]["new"]))
    return F.map_from_entries(differing)


def capture_changes(change_log: DataFrame) -> DataFrame:
    """Change events with the stay key and, for updates, the changed columns.

    Updates that change no column are dropped; rows captured twice stay two rows.
    """
    df = with_images(change_log)
    changed = changed_columns(F.col("before"), F.col("after"))
    keyed = F.when(F.col("operation") == "DELETE", F.col("before")).otherwise(F.col("after"))
    df = df.withColumn("changed", F.when(F.col("operation") == "UPDATE", changed).cast(CHANGED))
    df = df.where((F.col("operation") != "UPDATE") | (F.size("changed") > 0))
    return df.select("change_id", "table_name", "operation",
                     keyed.getItem("mabn").alias("patient_id"),
                     keyed.getItem("makb").alias("visit_id"),
                     keyed.getItem("maba").alias("record_id"), "changed")


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def drop_reason(table: Column, operation: Column, image: Column) -> Column:
    """Why a change must not be sent to the record system (NULL: send it).

    Echoes (rows the record system wrote, ``api`` 1) and rows it cannot
    accept: sheets with no record, orders with no doctor, outpatient vouchers
    with no record, movements other than issues and returns to store, supply
    vouchers, and transfer updates or transfers with a record.
    """
    api = image.getItem("api")
    echo_tables = table.isin("treatments", "service_orders", "vouchers")
    return (F.when(echo_tables & F.coalesce(api == "1", F.lit(False)), "echo")
            .when((table == "treatments") & _blank(image.getItem("maba")), "no_record")
            .when((table == "service_orders") & _blank(image.getItem("mabs")), "no_doctor")
            .when((table == "vouchers") & F.coalesce(image.getItem("noitru") == "0", F.lit(False))
                  & _blank(image.getItem("maba")), "no_record")
            .when((table == "vouchers")
                  & ~F.coalesce(image.getItem("loaixn").isin("xbb", "tto", "nkt"), F.lit(False)),
                  "movement")
            .when((table == "vouchers") & F.coalesce(image.getItem("kyhieu") == "TVT", F.lit(False)),
                  "supplies")
            .when((table == "transfers") & ((operation == "UPDATE") | ~_blank(image.getItem("maba"))),
                  "transfer"))


def suppress_echoes(change_log: DataFrame) -> DataFrame:
    """The change_log rows that may be sent on (full rows; see ``drop_reason``)."""
    df = with_images(change_log)
    kept = df.where(drop_reason(F.col("table_name"), F.col("operation"), F.col("image")).isNull())
    return kept.drop("before", "after", "image")


def _nonzero(c: Column) -> Column:
    """JavaScript-like ``Number(x) !== 0``: NULL and '' are zero, non-numbers are not."""
    t = F.trim(c)
    return F.when(_blank(t), F.lit(False)).otherwise(
        F.coalesce(t.try_cast("double") != 0, F.lit(True)))


def route_column(table: Column, operation: Column, before: Column, after: Column) -> Column:
    """Message kind of a change by the routing table; the first match wins."""
    upd = operation == "UPDATE"

    def old(k):
        return before.getItem(k)

    def new(k):
        return after.getItem(k)

    def sets(k):
        return ~_blank(new(k)) & ~new(k).eqNullSafe(old(k))

    stays = (F.when(upd & (_nonzero(new("ravien")) | ~_blank(new("ngayrv"))), "discharge_inpatient")
             .when(upd & (F.coalesce(new("ravien"), F.lit("")) != "0") & new("ravien").eqNullSafe(old("ravien")),
                   "drop")
             .when(upd & sets("madv"), "transfer_inpatient")
             .otherwise("admission_inpatient"))
    deletes = F.when(upd & F.coalesce(new("xoa") == "1", F.lit(False)) & ~new("xoa").eqNullSafe(old("xoa")),
                     "delete").otherwise("table_default")
    visits = (F.when(upd & (sets("ngayinphieu") | sets("madv_inphieu")), "discharge_outpatient")
              .when(upd & ~new("mathe").eqNullSafe(old("mathe")), "admission_outpatient")
              .when(upd, "drop")
              .otherwise("table_default"))
    return (F.when(table == "stays", stays)
            .when(table.isin("service_orders", "vouchers"), deletes)
            .when(table == "visits", visits)
            .when(table == "patients", "fan_out")
            .otherwise("table_default"))


def method_column(route: Column, operation: Column) -> Column:
    return (F.when(route.isin("drop", "fan_out"), F.lit(None).cast("string"))
            .when((operation == "DELETE") | (route == "delete"), "DELETE")
            .otherwise("POST"))


def route_events(change_log: DataFrame) -> DataFrame:
    """Surviving changes with their message kind (``route``) and HTTP method."""
    df = with_images(change_log)
    df = df.where(drop_reason(F.col("table_name"), F.col("operation"), F.col("image")).isNull())
    route = route_column(F.col("table_name"), F.col("operation"), F.col("before"), F.col("after"))
    df = df.withColumn("route", route)
    return df.select("change_id", "table_name", "route",
                     method_column(F.col("route"), F.col("operation")).alias("method"))


def capture_and_route(change_log: DataFrame) -> DataFrame:
    """Captured columns plus route and method for every surviving change (one parse)."""
    df = with_images(change_log)
    df = df.where(drop_reason(F.col("table_name"), F.col("operation"), F.col("image")).isNull())
    changed = changed_columns(F.col("before"), F.col("after"))
    keyed = F.when(F.col("operation") == "DELETE", F.col("before")).otherwise(F.col("after"))
    df = df.withColumn("changed", F.when(F.col("operation") == "UPDATE", changed).cast(CHANGED))
    df = df.where((F.col("operation") != "UPDATE") | (F.size("changed") > 0))
    route = route_column(F.col("table_name"), F.col("operation"), F.col("before"), F.col("after"))
    return df.select("change_id", "table_name", "operation",
                     keyed.getItem("mabn").alias("patient_id"),
                     keyed.getItem("maba").alias("record_id"), "changed",
                     route.alias("route"),
                     method_column(route, F.col("operation")).alias("method"))


def fan_out_patient(change_log: DataFrame, stays: DataFrame, cutoff: str = "202507") -> DataFrame:
    """Admission messages for each patient edit: active inpatient stays and the latest visit."""
    edits = change_log.where(F.col("table_name") == "patients").select(
        "change_id",
        F.coalesce(F.get_json_object("after_row", "$.mabn"),
                   F.get_json_object("before_row", "$.mabn")).alias("patient_id"))
    inpatient = stays.where((F.col("inpatient") == 1) & live()
                            & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)
                            & (F.col("daily_billing") == 0)
                            & (F.concat("period_year", "period_month") > cutoff)) \
        .select("patient_id", "record_id", F.lit("admission_inpatient").alias("kind"))
    latest = stays.where(F.col("inpatient") == 0).groupBy("patient_id").agg(
        F.max(F.struct("admitted_at", "record_id")).alias("m")) \
        .select("patient_id", F.col("m.record_id").alias("record_id"),
                F.lit("admission_outpatient").alias("kind"))
    targets = inpatient.unionByName(latest)
    return edits.join(targets, "patient_id").select("change_id", "record_id", "kind")


def backfill_admissions(stays: DataFrame, change_log: DataFrame, as_of: str,
                        look_back: int = 90) -> DataFrame:
    """Active inpatient stays admitted within the look-back that were never sent."""
    end = F.to_timestamp_ntz(F.lit(as_of))
    start = end - F.make_dt_interval(F.lit(look_back))
    candidates = stays.where((F.col("inpatient") == 1) & live()
                             & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)
                             & F.col("admitted_at").between(start, end))
    sent = change_log.where((F.col("table_name") == "stays") & F.col("processed")) \
        .select(F.get_json_object("after_row", "$.maba").alias("record_id")) \
        .where(F.col("record_id").isNotNull()).distinct()
    return candidates.join(sent, "record_id", "left_anti").select(
        "record_id", "patient_id", "visit_id", "dept_id", "admitted_at")


def retry_candidates(change_log: DataFrame, as_of=None, max_retry: int = 5, limit: int = 200) -> DataFrame:
    """The oldest undelivered changes still eligible for another attempt, ranked from 1.

    ``as_of`` is an instant (text or datetime); None means the time of the
    latest undelivered change, so a sweep run later still sees the last day
    of pending work.  A distributed top-k (``orderBy().limit()``)
    keeps at most ``limit`` rows per partition before the final ranking.
    """
    if as_of is None:
        end = change_log.where(F.col("processed") == F.lit(False)).select(F.max("created_at")).scalar()
    else:
        end = F.lit(as_of).cast("timestamp")
    log = change_log.withColumn("end", end)
    eligible = log.where((F.col("processed") == F.lit(False)) & F.col("retry_count").isNotNull()
                         & (F.col("retry_count") <= max_retry)
                         & (F.col("created_at") >= F.col("end") - F.expr("INTERVAL 1 DAY"))
                         & (F.col("created_at") <= F.col("end")))
    top = eligible.orderBy("created_at", "change_id").limit(limit)
    w = Window.orderBy("created_at", "change_id")
    return top.select("change_id", "table_name", "created_at", "retry_count",
                      F.row_number().over(w).cast("int").alias("rank"))


def lost_changes(change_log: DataFrame, as_of=None, max_retry: int = 5) -> DataFrame:
    """Per UTC day and table: changes captured, delivered, still waiting and lost, and the slowest delivery.

    Waiting changes are those a retry sweep at ``as_of`` (default: the latest
    ``created_at``) would still consider; an undelivered change that it would
    not is lost.  Changes created after ``as_of`` are left out.
    """
    end = change_log.select(F.max("created_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp")
    log = change_log.withColumn("end", end).where(F.col("created_at") <= F.col("end"))
    delivered = F.coalesce("processed", F.lit(False))
    waiting = F.coalesce(~F.col("processed") & (F.col("retry_count") <= max_retry)
                         & (F.col("created_at") >= F.col("end") - F.expr("INTERVAL 1 DAY")), F.lit(False))
    took = F.unix_micros("processed_at") - F.unix_micros("created_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    return log.groupBy(day.alias("day"), "table_name").agg(
        F.count(F.lit(1)).alias("captured"), F.count_if(delivered).alias("delivered"),
        F.count_if(waiting).alias("waiting"), F.count_if(~delivered & ~waiting).alias("lost"),
        F.floor(F.max(F.when(delivered, took)) / 1_000_000).cast("long").alias("slowest_seconds"))


# Image fields that identify a row of each watched table.
ROW_KEYS = {
    "stays": ["mabn", "makb"], "visits": ["mabn", "makb"], "treatments": ["iddienbien"],
    "service_orders": ["idchidinh", "macls"], "vouchers": ["sohd"], "patients": ["mabn"], "staff": ["manv"],
    "transfers": ["mabn", "makb", "ngaychuyen"],
}


def keyed_changes(change_log: DataFrame) -> DataFrame:
    """Changes of watched tables with their ``image`` text and ``row_key`` (NULL: no usable image or key)."""
    df = change_log.where(F.col("table_name").isin(*ROW_KEYS)).withColumn(
        "image", F.when(F.col("operation") == "DELETE", F.col("before_row")).otherwise(F.col("after_row")))
    fields = F.from_json("image", IMAGE)
    key = F.lit(None).cast("string")
    for table, names in ROW_KEYS.items():
        values = [F.try_element_at(fields, F.lit(name)) for name in names]
        # concat is NULL when any field is.
        joined = F.concat(values[0], *[part for v in values[1:] for part in (F.lit("|"), v)])
        key = F.when(F.col("table_name") == table, joined).otherwise(key)
    return df.withColumn("row_key", key)


def rebuild_tables(keyed: DataFrame) -> DataFrame:
    """The latest image of every row in ``keyed_changes``, whatever order the changes arrived in.

    The latest ``changed_at`` wins, then the highest ``change_id``.  Rows whose
    last change is a deletion stay, marked ``deleted``.
    """
    latest = F.max(F.struct("changed_at", "change_id", (F.col("operation") == "DELETE").alias("deleted"), "image"))
    rows = keyed.where(F.col("row_key").isNotNull()).groupBy("table_name", "row_key").agg(
        latest.alias("last"), F.count(F.lit(1)).alias("changes"))
    return rows.select("table_name", "row_key", "last.change_id", "last.changed_at", "last.deleted", "changes",
                       "last.image")


def stale_rows(keyed: DataFrame) -> DataFrame:
    """Rows that the record system doesn't show as they are now, and why.

    ``keyed`` holds the changes that may be sent, with their keys.  The record system shows
    the change delivered last, which is not always the latest: 'overtaken' rows were delivered in
    the wrong order, those 'behind' wait for a later change, and the others were 'never_sent'.
    """
    gone = (F.col("operation") == "DELETE").alias("gone")
    delivered = F.coalesce("processed", F.lit(False)) & F.col("processed_at").isNotNull()
    rows = keyed.where("row_key IS NOT NULL").groupBy("table_name", "row_key").agg(
        F.max(F.struct("changed_at", "change_id", delivered.alias("delivered"), gone, "image")).alias("latest"),
        F.max(F.when(delivered, F.struct("processed_at", "change_id", gone, "image"))).alias("shown"))
    differs = F.when(F.col("shown").isNull(), ~F.col("latest.gone")).when(F.col("latest.gone") | F.col("shown.gone"), F.col("latest.gone") != F.col("shown.gone")) \
        .otherwise(F.col("latest.image") != F.col("shown.image"))
    reason = F.when(F.col("shown").isNull(), "never_sent").when(F.col("latest.delivered"), "overtaken").otherwise("behind")
    return rows.where(differs).select("table_name", "row_key", reason.alias("reason"), F.col("latest.change_id").alias("latest_id"),
                                      F.col("shown.change_id").alias("shown_id"))
