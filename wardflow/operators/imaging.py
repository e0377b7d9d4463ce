"""Imaging-result requests: embedded images and report text."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.window import Window

from wardflow.functions.columns import QTY, live, to_ts
from wardflow.session import ensure_checkpoint_dir_for

REPORT_FIELDS = ("KetLuan", "MoTa", "GhiChu")


def extract_images(reqs: DataFrame) -> DataFrame:
    """One row per non-empty ``IMAGE<n>`` key (any case) of each imaging result.

    The image is base64, optionally behind a ``data:...;base64,`` prefix;
    ``bytes`` is NULL when it does not decode.  ``caption`` is the
    ``MOTA_IMAGE<n>`` value.  ``in_run`` is true when images 1..n are all
    present, which is how far the record system's numbering is unbroken.
    Everything is computed from the request's own map: no shuffle.
    """
    r = reqs.where(F.col("kind") == "imaging-result")
    entries = F.map_entries(F.col("body_map"))
    imgs = F.filter(entries, lambda e: F.lower(e["key"]).rlike(r"^image[0-9]+$")
                    & e["value"].isNotNull() & (e["value"] != ""))
    imgs = F.transform(imgs, lambda e: F.struct(
        F.substring(e["key"], 6, 20).try_cast("int").alias("n"), e["key"].alias("key"),
        e["value"].alias("value")))
    imgs = F.filter(imgs, lambda e: e["n"] > 0)
    caps = F.filter(entries, lambda e: F.lower(e["key"]).rlike(r"^mota_image[0-9]+$"))
    caps = F.transform(caps, lambda e: F.struct(
        F.substring(e["key"], 11, 20).try_cast("int").alias("n"), e["key"].alias("key"),
        e["value"].alias("value")))
    # Sorted by (n, key): when two keys differ only in case, the first in key order wins.
    ordered = F.array_sort(imgs)
    imgs = F.filter(ordered, lambda e, i: (i == 0) | (F.get(ordered, i - 1)["n"] != e["n"]))
    present = F.transform(imgs, lambda e: e["n"])
    first_gap = F.array_min(F.filter(F.sequence(F.lit(1), F.size(present) + 1),
                                     lambda k: ~F.array_contains(present, k)))
    base = r.select("request_id", imgs.alias("imgs"), caps.alias("caps"), first_gap.alias("first_gap"),
                    F.trim(F.col("body_map").getItem("PatientCode")).alias("pc"),
                    F.trim(F.col("body_map").getItem("AdmissionCode")).alias("ac"),
                    F.trim(F.col("body_map").getItem("MedSerCode")).alias("sc"),
                    to_ts(F.col("body_map").getItem("NgayChiDinh")).alias("ordered_at"))
    best = base.select("*", F.explode("imgs").alias("w")).withColumn("n", F.col("w.n"))
    caption = F.try_element_at(F.transform(F.array_sort(F.filter("caps", lambda c: c["n"] == F.col("n"))),
                                           lambda c: c["value"]), F.lit(1))
    payload = F.regexp_replace(F.col("w.value"), r"^data:[^,]*;base64,", "")
    name = F.concat(F.col("pc"), F.lit("_"), F.col("ac"), F.lit("_"), F.col("sc"), F.lit("_"),
                    F.date_format("ordered_at", "ddMMyyyy_HHmmss"), F.lit("_"), F.col("n").cast("string"),
                    F.lit(".jpg"))
    return best.select("request_id", F.col("n").cast("int").alias("image_no"), name.alias("name"),
                       caption.alias("caption"), F.try_to_binary(payload, F.lit("base64")).alias("bytes"),
                       (F.col("n") < F.col("first_gap")).alias("in_run"))


def write_image_files(images: DataFrame, out_dir: str) -> None:
    """Write every decoded image to ``out_dir/<name>``; runs inside the executors.

    ``out_dir`` must be a folder every executor can write to.  A rerun task
    rewrites the same files, so retries are harmless.
    """
    def write(rows):
        os.makedirs(out_dir, exist_ok=True)
        for row in rows:
            if row.bytes is not None and row.name:
                with open(os.path.join(out_dir, os.path.basename(row.name)), "wb") as fh:
                    fh.write(row.bytes)

    images.select("name", "bytes").foreachPartition(write)


def clean_text(c) -> F.Column:
    """Escaped line breaks to real ones, then doubled backslashes to single ones."""
    out = F.replace(c, F.lit("\\X0D\\X0A"), F.lit("\r\n"))
    out = F.replace(out, F.lit("\\X0D"), F.lit("\r"))
    out = F.replace(out, F.lit("\\X0A"), F.lit("\n"))
    return F.replace(out, F.lit("\\\\"), F.lit("\\"))


def clean_report_text(reqs: DataFrame) -> DataFrame:
    """Report text of each imaging result with escaped line breaks turned into real ones."""
    r = reqs.where(F.col("kind") == "imaging-result")
    return r.select("request_id", *[clean_text(F.col("body_map").getItem(f)).alias(f) for f in REPORT_FIELDS])


def imaging_requests(reqs: DataFrame) -> DataFrame:
    from wardflow.functions.columns import to_bool
    from wardflow.sources.requests import code

    return reqs.where(F.col("kind") == "imaging-result").select(
        "request_id", "seq", "patient_id", "visit_id", "record_id", "sheet_id",
        code("MedSerCode").alias("service_id"),
        to_ts(F.col("body_map").getItem("NgayChiDinh")).alias("ordered_at"),
        to_ts(F.col("body_map").getItem("NgayThucHien")).alias("performed_at"),
        to_ts(F.col("body_map").getItem("NgayKetQua")).alias("reported_at"),
        F.coalesce(to_bool(F.col("body_map").getItem("IsHuyKetQua")), F.lit(False)).alias("retract"))


#: What decides which lines a result may belong to.
ORDER_KEY = ["patient_id", "visit_id", "record_id", "service_id", "sheet_id"]
MATCHES = pa.schema({"request_id": pa.int64(), "seq": pa.int64(), "retract": pa.bool_(), "service_id": pa.string(), "line_id": pa.int64(),
                     "order_id": pa.string(), "line_ordered_at": pa.timestamp("us"), "status": pa.string()})


def match_results(reqs: DataFrame, service_orders: DataFrame, stays: DataFrame, min_perform_minutes: int = 0,
                  min_report_minutes: int = 0, barred: DataFrame | None = None) -> DataFrame:
    """The order line each imaging result belongs to, each line given to one result at a time.

    Results are taken in arrival order.  One may belong to the live lines of its stay,
    service and sheet, from the month before its report on, that aren't performed yet;
    the earliest line wins and is performed from then on.  A retraction takes the
    earliest performed line and frees it for later results.

    A result must be performed, and then reported, more than the given minutes after its
    order, and an outpatient's before the visit is closed.  ``status`` is 'matched' or
    what keeps a result from its line: 'no_order', 'turnaround', 'after_close', or the
    ``reason`` that ``barred`` (request_id, reason) names.  Such results claim nothing.
    """
    r = imaging_requests(reqs).withColumn("since", F.date_format(F.add_months(F.coalesce("reported_at", "ordered_at"), -1), "yyyyMM"))
    if barred is None:
        r = r.withColumn("reason", F.lit(None).cast("string"))
    else:
        r = r.join(barred.groupBy("request_id").agg(F.min("reason").alias("reason")), "request_id", "left")
    closed = stays.where((F.col("inpatient") == 0) & (F.col("discharged") > 0)).groupBy(
        F.upper("patient_id").alias("patient_id"), "visit_id", "record_id").agg(F.min("discharged_at").alias("closed_at"))
    r = r.join(closed, ["patient_id", "visit_id", "record_id"], "left")
    asked = r.select("patient_id", "visit_id", "record_id", "service_id").distinct()
    lines = service_orders.where(live()).withColumn("patient_id", F.upper("patient_id")).join(asked, asked.columns, "left_semi").select(
        *ORDER_KEY, "line_id", "order_id", F.col("ordered_at").cast("timestamp_ntz").alias("line_ordered_at"),
        F.concat("period_year", "period_month").alias("period"), F.col("execution_state").eqNullSafe(1).alias("performed"),
        (F.coalesce("execution_state", F.lit(0)) == 0).alias("open"))
    # Results without a complete key belong to no line, so they needn't meet.
    alone = F.col("patient_id").isNull() | F.col("visit_id").isNull() | F.col("record_id").isNull() | F.col("service_id").isNull()
    place = F.when(alone, F.xxhash64("request_id")).otherwise(F.xxhash64(*ORDER_KEY))
    rows = lines.unionByName(r.withColumn("ordered_at", F.col("ordered_at").cast("timestamp_ntz")), allowMissingColumns=True).withColumn("place", place)
    # A key's lines, earliest first, and then its results as they arrived.
    ordered = rows.repartition("place").sortWithinPartitions("place", *ORDER_KEY, F.col("seq").asc_nulls_first(), "request_id", "line_ordered_at", "line_id")
    minutes = (dt.timedelta(minutes=min_perform_minutes), dt.timedelta(minutes=min_report_minutes))

    def verdict(result: dict, line: dict | None) -> str:
        if line is None:
            return "no_order"
        times = (line["line_ordered_at"], result["performed_at"], result["reported_at"])
        if result["retract"]:
            return "matched"
        if None in times or times[1] - times[0] <= minutes[0] or times[2] - times[1] <= minutes[1]:
            return "turnaround"
        return "after_close" if result["closed_at"] and times[2] >= result["closed_at"] else "matched"

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, known = None, []
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                own = [row[name] for name in ORDER_KEY]
                if own != key:
                    key, known = own, []
                if row["request_id"] is None:
                    known.append(row)
                    continue
                wanted = "performed" if row["retract"] else "open"
                line = None if row["reason"] else next((x for x in known if x[wanted] and row["since"] and x["period"] and x["period"] >= row["since"]), None)
                status = row["reason"] or verdict(row, line)
                if status == "matched":
                    line["performed"], line["open"] = not row["retract"], row["retract"]
                found.append({name: row[name] for name in ("request_id", "seq", "retract", "service_id")} | {
                    name: line and line[name] for name in ("line_id", "order_id", "line_ordered_at")} | {"status": status})
            yield pa.RecordBatch.from_pylist(found, schema=MATCHES)

    return ordered.mapInArrow(fold, from_arrow_schema(MATCHES))


def post_imaging_results(reqs: DataFrame, staff: DataFrame, stays: DataFrame, service_orders: DataFrame) -> DataFrame:
    """Verdict per imaging result and the change it makes.

    Checks, in order: performer and reporter licensed and active (a retraction needs
    neither), active stay, then the order match, in which refused results take no
    line.  A matched result is recorded, its order line marked performed and its images
    replaced; a retraction deletes the result and resets the line to not performed.
    """
    from wardflow.operators import rules

    r = reqs.where(F.col("kind") == "imaging-result")
    kept = imaging_requests(r).where(~F.col("retract")).select("request_id")
    staff_bad = rules.check_staff(r, staff).join(kept, "request_id", "left_semi").select("request_id", F.lit("staff").alias("reason"))
    stay_bad = rules.check_active_stay(r, stays).select("request_id", F.lit("stay").alias("reason"))
    m = match_results(r, service_orders, stays, barred=staff_bad.union(stay_bad))
    images = extract_images(r).groupBy("request_id").agg(F.count(F.lit(1)).alias("images"))
    ok = F.col("status") == "matched"
    return m.join(images, "request_id", "left").select(
        "request_id", "seq", F.when(ok, "success").otherwise("error").alias("status"), F.when(~ok, F.col("status")).alias("reason"),
        F.when(ok & F.col("retract"), "retract").when(ok, "record").alias("action"), "line_id", "order_id",
        F.when(ok & ~F.col("retract"), 1).when(ok, 0).alias("new_execution_state"),
        F.when(ok & ~F.col("retract"), F.coalesce("images", F.lit(0))).otherwise(0).alias("images"))


def orders_after_results(posted: DataFrame, service_orders: DataFrame) -> DataFrame:
    """service_orders with the state that the last accepted result or retraction left each line in."""
    last = posted.where("status = 'success'").groupBy("line_id").agg(F.max_by("new_execution_state", F.struct("seq", "request_id")).alias("_state"))
    return service_orders.join(last, "line_id", "left").withColumn("execution_state", F.coalesce("_state", "execution_state")).select(*service_orders.columns)


# Imaging kinds that use film: X-ray, digital X-ray, MRI, CT.
FILM_KINDS = ("XQ", "XQKTS", "MRI", "CCT")
FILM_MOVES = "line_id bigint, film_id string, period string, lot_id bigint, quantity decimal(14,3), place bigint"


def consume_film(service_orders: DataFrame, film_lots: DataFrame) -> DataFrame:
    """Film to hand out for performed results, and film to take back for lines no longer performed.

    Film comes back first.  Then each performed line without film, in order of its time, takes its
    service's default quantity from the first lot (by number) of its month that covers all of it.
    A line that no lot covers is listed without a lot.  Voucher numbers are the month and
    a running number that goes on after the month's highest, film by film.
    """
    period = F.concat("period_year", "period_month").alias("period")
    performed = service_orders.where(live() & (F.col("execution_state") == 1)).select("line_id", "service_id", "ordered_at", period)
    lots = film_lots.select("lot_id", "film_id", period, "issues", (
        F.col("opening") + F.coalesce("received", F.lit(0)) - F.coalesce("issued", F.lit(0))).alias("left"))
    issued = lots.select("lot_id", "film_id", "period", F.explode("issues").alias("i")).select("lot_id", "film_id", "period", "i.*")
    held = issued.where(live())
    back = held.join(performed, "line_id", "left_anti")
    returned = back.groupBy("lot_id").agg(F.sum("quantity").alias("back"))
    supply = lots.join(returned, "lot_id", "left").select("film_id", "period", "lot_id", (F.col("left") + F.coalesce("back", F.lit(0))).cast(QTY).alias("quantity"))
    films = film_lots.select("film_id", F.explode("default_for").alias("d")).where(F.col("d.modality").isin(*FILM_KINDS)) \
        .select("film_id", "d.service_id", "d.quantity").distinct()
    wanted = performed.join(held.select("line_id"), "line_id", "left_anti").join(films, "service_id").select("film_id", "period", "quantity", "line_id", "ordered_at")
    # Each film's lots of a month, by number, and then the lines that want it.
    rows = supply.unionByName(wanted, allowMissingColumns=True).repartition("film_id", "period").sortWithinPartitions(
        "film_id", "period", F.col("line_id").isNotNull(), "lot_id", "ordered_at", "line_id")

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, stock, place = None, {}, 0
        for batch in batches:
            found = []
            for row in batch.to_pylist():
                if (row["film_id"], row["period"]) != key:
                    key, stock, place = (row["film_id"], row["period"]), {}, 0
                if row["line_id"] is None:
                    stock[row["lot_id"]] = row["quantity"]
                    continue
                lot = next((lot for lot, left in stock.items() if left >= row["quantity"]), None)
                if lot is not None:
                    stock[lot] -= row["quantity"]
                    place += 1
                found.append({name: row[name] for name in ("line_id", "film_id", "period", "quantity")} | {"lot_id": lot, "place": place if lot is not None else None})
            yield pa.RecordBatch.from_pylist(found, schema=FILM_SCHEMA)

    # Read twice: for the numbers each film needs, and for the lines.
    ensure_checkpoint_dir_for(service_orders.sparkSession)
    taken = rows.mapInArrow(fold, FILM_MOVES).checkpoint()
    months = issued.groupBy(F.substring("voucher_no", 1, 6).alias("period")).agg(F.max(F.substring("voucher_no", 7, 20).try_cast("bigint")).alias("highest"))
    before = Window.partitionBy("period").orderBy("film_id").rowsBetween(Window.unboundedPreceding, -1)
    starts = taken.groupBy("period", "film_id").agg(F.count("lot_id").alias("n")).join(months, "period", "left").select(
        "period", "film_id", (F.coalesce("highest", F.lit(0)) + F.coalesce(F.sum("n").over(before), F.lit(0))).alias("start"))
    number = (F.col("start") + F.col("place")).cast("string")
    given = taken.join(starts, ["period", "film_id"]).select(
        "line_id", F.when(F.col("lot_id").isNull(), "no_stock").otherwise("issue").alias("action"), "film_id", "lot_id", "quantity",
        F.concat("period", F.lpad(number, F.greatest(F.length(number), F.lit(4)), F.lit("0"))).alias("voucher_no"))
    return given.unionByName(back.select("line_id", F.lit("take_back").alias("action"), "film_id", "lot_id", "quantity", "voucher_no"))


FILM_SCHEMA = pa.schema({"line_id": pa.int64(), "film_id": pa.string(), "period": pa.string(), "lot_id": pa.int64(),
                         "quantity": pa.decimal128(14, 3), "place": pa.int64()})
