"""The hospital tables after accepted requests: what each kind of request leaves behind.

Every function takes current tables and returns the changed ones, by name, in full and
with unchanged columns, ready for ``sources.versions.publish``.  Requests are judged by
the operators that also report them, so a verdict and its effects can't differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.columns import QTY, live, utc_wall_clock
from wardflow.operators import pharmacy, services, stock, treatments
from wardflow.sources.requests import code


def owner() -> Column:
    return F.upper(F.trim("patient_id"))


def marked_deleted(table: DataFrame, line_ids: DataFrame) -> DataFrame:
    """``table`` with the live lines among ``line_ids`` soft-deleted."""
    gone = line_ids.select("line_id").distinct().withColumn("_gone", F.lit(True))
    deleted = F.when(F.col("_gone") & live(), 1).otherwise(F.col("deleted"))
    return table.join(gone, "line_id", "left").withColumn("deleted", deleted).select(*table.columns)


def lots_moved(stock_lots: DataFrame, lines: DataFrame, undo: bool = False) -> DataFrame:
    """``stock_lots`` after the live ``lines`` moved their counters, or after those movements are undone."""
    if undo:
        lines = lines.withColumn("quantity", (-F.col("quantity")).cast(QTY))
    return stock.lots_after_movements(stock_lots, lines)


def prescriptions_voided(reqs: DataFrame, stays: DataFrame, voucher_lines: DataFrame, stock_lots: DataFrame) -> dict[str, DataFrame]:
    """Lines of voided vouchers are soft-deleted and give back the stock they held."""
    voided = pharmacy.void_prescriptions(reqs, stays, voucher_lines).where("status = 'success'").select("voucher_id")
    lines = voucher_lines.where(live()).join(voided, "voucher_id", "left_semi")
    return {"voucher_lines": marked_deleted(voucher_lines, lines), "stock_lots": lots_moved(stock_lots, lines, undo=True)}


def services_cancelled(reqs: DataFrame, stays: DataFrame, service_orders: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """The cancelled service's lines and those of its child services are soft-deleted.

    The service's own lines belong to the request's stay, the children's to the order.
    """
    asked = reqs.select("request_id", F.col("patient_id").alias("asked_patient"), F.col("record_id").alias("asked_record"))
    done = services.cancel_services(reqs, stays, service_orders, catalog).where("status = 'success'").join(asked, "request_id")
    lines = service_orders.where(live()).select("line_id", "order_id", "service_id", owner().alias("patient_id"), "record_id")
    own = lines.join(done, ["order_id", "service_id"]).where("patient_id = asked_patient AND record_id = asked_record")
    parents = catalog.where("parent_id IS NOT NULL").select("service_id", "parent_id")
    children = lines.join(parents, "service_id").join(
        done.select("order_id", F.col("service_id").alias("parent_id")), ["order_id", "parent_id"])
    return {"service_orders": marked_deleted(service_orders, own.select("line_id").union(children.select("line_id")))}


def sheets_voided(reqs: DataFrame, stays: DataFrame, sheets: DataFrame, voucher_lines: DataFrame, service_orders: DataFrame,
                  stock_lots: DataFrame) -> dict[str, DataFrame]:
    """Voided sheets are removed, their voucher and order lines soft-deleted, and their stock given back."""
    voided = pharmacy.void_treatment_sheets(reqs, stays, sheets, voucher_lines, service_orders).where("status = 'success'") \
        .join(reqs.select("request_id", "patient_id", "record_id"), "request_id").select(*pharmacy.SHEET_KEY).distinct()

    def of_voided(table: DataFrame, how: str) -> DataFrame:
        keys = voided.select(*(F.col(name).alias(f"_{name}") for name in pharmacy.SHEET_KEY))
        same = (F.col("sheet_id") == F.col("_sheet_id")) & (owner() == F.col("_patient_id")) & (F.col("record_id") == F.col("_record_id"))
        return table.join(keys, same, how)

    issued = of_voided(voucher_lines.where(live()), "left_semi")
    return {"treatments": of_voided(sheets, "left_anti"), "voucher_lines": marked_deleted(voucher_lines, issued),
            "service_orders": marked_deleted(service_orders, of_voided(service_orders, "left_semi")),
            "stock_lots": lots_moved(stock_lots, issued, undo=True)}


def in_form(rows: DataFrame, schema: T.StructType) -> DataFrame:
    """``rows`` with the columns of ``schema``, NULL where they have none."""
    return rows.select(*((F.col(f.name) if f.name in rows.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in schema))


def line_number(*parts: str | Column) -> Column:
    """A number for a new line, the same each time a task computes it."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 1)


def drugs_returned(reqs: DataFrame, voucher_lines: DataFrame, stock_lots: DataFrame) -> dict[str, DataFrame]:
    """Granted returns become lines beside the issues they refer to, and their lots count them."""
    back = pharmacy.return_drugs(reqs, voucher_lines).where("source_line_id IS NOT NULL").select(
        "request_id", "return_voucher_id", F.col("source_line_id").alias("line_id"),
        *(F.col(name).alias(f"_{name}") for name in ("source_voucher_id", "movement", "quantity", "amount")))
    lines = voucher_lines.join(back, "line_id").withColumns({
        "line_id": line_number("request_id", "line_id"), "voucher_id": F.col("return_voucher_id"), "deleted": F.lit(0), "from_emr": F.lit(1),
        **{name: F.col(f"_{name}") for name in ("source_voucher_id", "movement", "quantity", "amount")}}).select(*voucher_lines.columns)
    return {"voucher_lines": voucher_lines.unionByName(lines), "stock_lots": lots_moved(stock_lots, lines)}


def prescriptions_reduced(reqs: DataFrame, voucher_lines: DataFrame, stock_lots: DataFrame) -> dict[str, DataFrame]:
    """Undispensed lines keep what wasn't returned, at its price; lines left with nothing are soft-deleted."""
    cut = pharmacy.reduce_prescriptions(reqs, voucher_lines).where("line_id IS NOT NULL").groupBy("line_id").agg(
        F.min("new_quantity").alias("_quantity"), F.min("new_amount").alias("_amount"))
    lines = voucher_lines.join(cut, "line_id", "left")
    less = lines.where("_quantity IS NOT NULL").withColumn("quantity", (F.col("quantity") - F.col("_quantity")).cast(QTY))
    kept = F.col("_quantity") > 0
    after = lines.withColumns({"quantity": F.when(kept, F.col("_quantity")).otherwise(F.col("quantity")),
                               "amount": F.when(kept, F.col("_amount")).otherwise(F.col("amount")),
                               "deleted": F.when(F.col("_quantity") <= 0, 1).otherwise(F.col("deleted"))})
    return {"voucher_lines": after.select(*voucher_lines.columns), "stock_lots": lots_moved(stock_lots, less, undo=True)}


def sheets_signed(reqs: DataFrame, sheets: DataFrame) -> dict[str, DataFrame]:
    return {"treatments": treatments.treatments_after_signing(reqs, sheets)}


def stays_rolled_up(reqs: DataFrame, stays: DataFrame) -> dict[str, DataFrame]:
    return {"stays": treatments.stays_after_roll_up(stays, treatments.roll_up_stay(reqs, stays))}


def prescriptions_posted(posted: DataFrame, reqs: DataFrame, stays: DataFrame, voucher_lines: DataFrame,
                         stock_lots: DataFrame) -> dict[str, DataFrame]:
    """The lines of ``verdicts.post_prescriptions`` are stored in place of their vouchers' earlier ones.

    Replaced lines are soft-deleted and give back their stock before the new ones take theirs.
    """
    accepted = posted.where("status = 'success'")
    replaced = voucher_lines.where(live()).join(accepted.select("voucher_id").distinct(), "voucher_id", "left_semi")
    key = ["patient_id", "visit_id", "record_id"]
    payer = stays.where(live()).groupBy(owner().alias("patient_id"), "visit_id", "record_id").agg(
        *(F.min_by(name, "admitted_at").alias(name) for name in ("payer_id", "inpatient", "daily_billing")))
    heads = reqs.select("request_id", "sheet_id", *key).join(payer, key, "left")
    period = stock_lots.select("lot_id", "period_year", "period_month")
    in_cabinet = F.col("cabinet_id").isNotNull()
    lines = accepted.where("lot_id IS NOT NULL").join(heads, "request_id").join(period, "lot_id").withColumns({
        "line_id": line_number("request_id", "line_no", "lot_id"), "tag": F.lit("BT"), "voucher_date": F.col("issued_at").cast("date"),
        "store_id": F.when(~in_cabinet, F.col("store_id")), "dispensed": F.lit(0), "paid": F.lit(0), "deleted": F.lit(0)})
    lines = in_form(lines, voucher_lines.schema)
    freed = lots_moved(stock_lots, replaced, undo=True)
    return {"voucher_lines": marked_deleted(voucher_lines, replaced).unionByName(lines), "stock_lots": lots_moved(freed, lines)}


def orders_merged(merged: DataFrame, reqs: DataFrame, stays: DataFrame, service_orders: DataFrame) -> dict[str, DataFrame]:
    """The line changes of ``verdicts.merge_service_orders`` are made; of an order sent again, only the last version counts."""
    key = ["patient_id", "visit_id", "record_id"]
    heads = reqs.select("request_id", "sheet_id", *key, code("EmployeeCode").alias("staff_id"), utc_wall_clock("received_at").alias("entered_at"))
    changes = merged.where("status = 'success' AND action IS NOT NULL").join(heads, "request_id")
    last = changes.groupBy(*key, "order_id").agg(F.max(F.struct("seq", "request_id"))["request_id"].alias("request_id"))
    changes = changes.join(last, [*key, "order_id", "request_id"], "left_semi").withColumn("covered", F.coalesce("is_hi", F.lit(False)).cast("int"))
    moved = ["quantity", "ordered_at", "unit_price", "surcharge", "amount", "covered"]
    updates = changes.where("action = 'update'").select("line_id", F.lit(True).alias("_updated"), *(F.col(name).alias(f"_{name}") for name in moved))
    kept = marked_deleted(service_orders, changes.where("action = 'delete'")).join(updates, "line_id", "left").withColumns(
        {name: F.when(F.col("_updated"), F.col(f"_{name}")).otherwise(F.col(name)) for name in moved}).select(*service_orders.columns)
    wards = stays.where(live()).groupBy(owner().alias("patient_id"), "visit_id", "record_id").agg(F.min("dept_id").alias("dept_id"))
    new = changes.where("action = 'insert'").join(wards, key, "left").withColumns({
        "line_id": line_number("request_id", "service_id", "ordered_at", "is_hi", "is_child"), "from_emr": F.lit(1),
        "period_year": F.date_format("ordered_at", "yyyy"), "period_month": F.date_format("ordered_at", "MM"),
        **{name: F.lit(0) for name in ("premium", "paid", "execution_state", "deleted")}})
    return {"service_orders": kept.unionByName(in_form(new, service_orders.schema))}


def sheets_posted(posted: DataFrame, accepted: DataFrame, stays: DataFrame, sheets: DataFrame, beds: DataFrame) -> dict[str, DataFrame]:
    """Sheets of ``verdicts.post_treatment_sheets`` are stored, and their stays and beds follow.

    ``accepted`` are the requests without an error: no other moves a bed.  Columns that a request doesn't carry keep their values.
    """
    rows = posted.where("status = 'success' AND latest").withColumn("from_emr", F.lit(1))
    sent = [name for name in sheets.columns if name in rows.columns and name != "sheet_id"]
    updates = rows.select("sheet_id", F.lit(True).alias("_sent"), *(F.col(name).alias(f"_{name}") for name in sent))
    kept = sheets.join(updates, "sheet_id", "left").withColumns(
        {name: F.when(F.col("_sent"), F.col(f"_{name}").cast(sheets.schema[name].dataType)).otherwise(F.col(name)) for name in sent}).select(*sheets.columns)
    new = in_form(rows.join(sheets, "sheet_id", "left_anti"), sheets.schema)
    holders = treatments.assign_beds(accepted, beds, stays).where("request_id IS NOT NULL OR patient_id IS NULL").select(
        "dept_id", "bed_id", F.lit(True).alias("_moved"), F.col("patient_id").alias("_patient"), F.col("record_id").alias("_record"))
    taken = beds.join(holders, ["dept_id", "bed_id"], "left").withColumns({
        "patient_id": F.when(F.col("_moved"), F.col("_patient")).otherwise(F.col("patient_id")),
        "record_id": F.when(F.col("_moved"), F.col("_record")).otherwise(F.col("record_id"))}).select(*beds.columns)
    return {"treatments": kept.unionByName(new), "beds": taken} | stays_rolled_up(accepted, stays)
