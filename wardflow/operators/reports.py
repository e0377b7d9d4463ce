"""Reports for the ward application: beds, census, histories, costs and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import live, utc_wall_clock

STAY_KEY = ["patient_id", "visit_id", "record_id"]


def available_beds(beds: DataFrame, stays: DataFrame, mode: int = 1) -> DataFrame:
    """Usable beds of each department, sorted, with their count.

    Mode 2 keeps only beds nobody holds: no holder on the bed row and no
    active inpatient stay on that department and bed.
    """
    usable = beds.where(F.coalesce("blocked", F.lit(0)) == 0)
    if mode == 2:
        usable = usable.where(F.coalesce("patient_id", F.lit("")) == "")
        held = stays.where((F.col("inpatient") == 1) & live()
                           & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)) \
            .where(F.col("bed_id").isNotNull()).select("dept_id", "bed_id").distinct()
        usable = usable.join(held, ["dept_id", "bed_id"], "left_anti")
    per_dept = usable.select("dept_id", "bed_id").distinct().groupBy("dept_id").agg(
        F.array_sort(F.collect_list("bed_id")).alias("beds"))
    return per_dept.select("dept_id", "beds", F.size("beds").cast("int").alias("count"))


def ward_census(stays: DataFrame, treatments: DataFrame, patients: DataFrame) -> DataFrame:
    """Current inpatients with a live treatment sheet in their present department."""
    current = stays.where((F.col("inpatient") == 1) & live()
                          & (F.coalesce(F.col("discharged"), F.lit(0)) == 0))
    sheets = treatments.where(live()).select(*STAY_KEY, "dept_id")
    current = current.join(sheets, [*STAY_KEY, "dept_id"], "left_semi")
    names = patients.select("patient_id", "family_name", "given_name")
    return current.select("dept_id", "record_id", "patient_id").distinct() \
        .join(names, "patient_id", "left") \
        .select("dept_id", "record_id", "patient_id", "family_name", "given_name")


def treatment_history(treatments: DataFrame, voucher_lines: DataFrame, service_orders: DataFrame) -> DataFrame:
    """Per live sheet, its distinct live drugs and priced services (sorted)."""
    drugs = voucher_lines.where(live() & F.col("sheet_id").isNotNull()).groupBy("sheet_id").agg(
        F.array_sort(F.collect_set("drug_id")).alias("drugs"))
    services = service_orders.where(live() & (F.col("unit_price") > 0) & F.col("sheet_id").isNotNull()) \
        .groupBy("sheet_id").agg(F.array_sort(F.collect_set("service_id")).alias("services"))
    sheets = treatments.where(live()).select("sheet_id", "record_id", "noted_at")
    empty = F.array().cast("array<string>")
    return sheets.join(drugs, "sheet_id", "left").join(services, "sheet_id", "left").select(
        "sheet_id", "record_id", "noted_at",
        F.coalesce(F.col("drugs"), empty).alias("drugs"),
        F.coalesce(F.col("services"), empty).alias("services"))


def voucher_totals(voucher_lines: DataFrame) -> DataFrame:
    """Quantity and amount per voucher and drug over live lines, with the voucher total."""
    from pyspark.sql.window import Window

    per_drug = voucher_lines.where(live()).groupBy("voucher_id", "drug_id").agg(
        F.sum("quantity").alias("quantity"), F.sum("amount").alias("amount"))
    w = Window.partitionBy("voucher_id")
    return per_drug.select(
        "voucher_id", "drug_id", F.col("quantity").cast("decimal(24,3)").alias("quantity"),
        F.col("amount").cast("decimal(28,4)").alias("amount"),
        F.sum("amount").over(w).cast("decimal(28,4)").alias("voucher_amount"))


def first_line_per_voucher(voucher_lines: DataFrame, columns: list[str]) -> DataFrame:
    """Per voucher, columns of its live line with the lowest (line_no, line_id)."""
    ordered = F.struct(F.col("line_no"), F.col("line_id"), *[F.col(c).alias("v_" + c) for c in columns])
    g = voucher_lines.where(live()).groupBy("voucher_id").agg(F.min(ordered).alias("f"))
    return g.select("voucher_id", *[F.col("f.v_" + c).alias(c) for c in columns])


def prescription_history(voucher_lines: DataFrame, patient_id: str | None = None) -> DataFrame:
    """A patient's (or every patient's) live vouchers with print, payment and edit state."""
    lines = voucher_lines if patient_id is None else voucher_lines.where(F.col("patient_id") == patient_id)
    out = first_line_per_voucher(lines, ["patient_id", "record_id", "issued_at", "dispensed", "paid",
                                         "edit_state"])
    if patient_id is not None:
        out = out.where(F.col("patient_id") == patient_id)
    return out


def service_cost(service_orders: DataFrame) -> DataFrame:
    """Live service amounts per patient, and per patient, order and order second.

    Both grains come from one grouping-sets aggregation (one shuffle).
    """
    lines = service_orders.where(live()).select(
        "patient_id", "order_id", F.date_trunc("second", "ordered_at").cast("timestamp_ntz").alias("ordered_at"), "amount")
    g = lines.groupingSets([["patient_id"], ["patient_id", "order_id", "ordered_at"]],
                           "patient_id", "order_id", "ordered_at") \
        .agg(F.sum("amount").alias("amount"), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, "order").otherwise("patient")
    return g.select(level.alias("level"), "patient_id", "order_id", "ordered_at",
                    F.col("amount").cast("decimal(28,4)").alias("amount"))


def orderable_services(services: DataFrame, type_id: str | None = None,
                       exclude_sex: int | None = None) -> DataFrame:
    """Usable top-level services and the usable children of usable parents."""
    svc = services
    if type_id is not None:
        svc = svc.where(F.col("type_id") == type_id)
    if exclude_sex is not None:
        svc = svc.where(F.col("sex").isNull() | (F.col("sex") != exclude_sex))
    usable = svc.where(F.col("usable") == 1)
    top = usable.where(F.col("parent_id").isNull()).withColumn("kind", F.lit("top"))
    parents = services.where(F.col("usable") == 1).select(F.col("service_id").alias("parent_id"))
    child = usable.join(parents, "parent_id", "left_semi").withColumn("kind", F.lit("child"))
    cols = ["service_id", "kind", "parent_id", "type_id", "insured_price", "list_price", "premium_price"]
    return top.select(*cols).unionByName(child.select(*cols))


def daily_log(inbox: DataFrame, change_log: DataFrame, log: str = "inbox", day=None) -> DataFrame:
    """One UTC day of received requests or captured changes, newest first.

    ``day`` is a date; when it is None the latest day present in the log is used.
    """
    if log == "inbox":
        src = inbox.select(F.col("request_id").alias("id"), F.col("received_at").alias("at"), "path")
    else:
        src = change_log.select(F.col("change_id").alias("id"), F.col("created_at").alias("at"),
                                F.col("table_name").alias("path"))
    src = src.withColumn("_day", F.to_date(utc_wall_clock("at")))
    if day is None:
        latest = src.agg(F.max("_day").alias("_day"))
        src = src.join(latest, "_day", "left_semi")
    else:
        src = src.where(F.col("_day") == F.lit(day).cast("date"))
    return src.select("id", "at", "path").orderBy(F.col("at").desc(), F.col("id").desc())


def _full_name() -> F.Column:
    return F.concat(F.col("family_name"), F.lit(" "), F.col("given_name"))


def stock_for_stay(reqs: DataFrame, stays: DataFrame, stock_lots: DataFrame, departments: DataFrame) -> DataFrame:
    """Free stock each prescription request's stay may draw on.

    The source is the cabinets of the stay's department; a department with
    no cabinet draws on the inpatient stores instead.  One row per
    (request, location, drug it names) with the summed free quantity of live,
    issuable lots in the request's period; a request whose stay is unknown
    gets one row with ``source`` 'unknown_stay'.
    """
    from wardflow.operators.stock import free_qty, not_banned
    from wardflow.sources.request_parts import prescription_lines
    from wardflow.sources.requests import body_field
    from wardflow.functions.columns import to_ts

    r = reqs.where(F.col("kind") == "prescription").select(
        "request_id", "patient_id", "record_id", to_ts(body_field("Ngay")).alias("ngay"))
    r = r.withColumn("period_year", F.date_format("ngay", "yyyy")).withColumn("period_month", F.date_format("ngay", "MM"))
    st = stays.where(live()).select(F.upper("patient_id").alias("patient_id"), "record_id", "dept_id").distinct()
    known = r.join(st, ["patient_id", "record_id"], "left")
    asked = prescription_lines(reqs.where(F.col("kind") == "prescription")).select("request_id", "drug_id").distinct()
    cabinets = departments.where((F.col("kind") == 3) & live()).select(
        F.col("short_name").alias("dept_id"), F.col("dept_id").alias("location_id")) \
        .withColumn("location_kind", F.lit("cabinet"))
    stores = departments.where((F.col("kind") == 2) & live() & (F.col("inpatient_store") == 1)) \
        .select(F.col("dept_id").alias("location_id")).withColumn("location_kind", F.lit("store"))
    with_cab = known.where(F.col("dept_id").isNotNull()).join(cabinets, "dept_id", "left")
    via_cab = with_cab.where(F.col("location_id").isNotNull()).join(asked, "request_id")
    no_cab = with_cab.where(F.col("location_id").isNull()).join(asked, "request_id") \
        .select("request_id", "drug_id", "period_year", "period_month")
    lots = stock_lots.where(live() & not_banned())
    cab_lots = lots.where(F.col("cabinet_id").isNotNull()).select(
        F.col("cabinet_id").alias("location_id"), "drug_id", "period_year", "period_month", free_qty().alias("free"))
    store_lots = lots.where(F.col("cabinet_id").isNull()).join(
        stores.select(F.col("location_id").alias("store_id")), "store_id", "left_semi").select(
        F.col("store_id").alias("location_id"), "drug_id", "period_year", "period_month", free_qty().alias("free"))
    # Free stock is summed per (location, drug, period) before it meets the requests.
    keys = ["location_id", "drug_id", "period_year", "period_month"]
    cab_totals = cab_lots.groupBy(*keys).agg(F.sum("free").cast(QTY_SUM).alias("free"))
    store_totals = store_lots.groupBy(*keys).agg(F.sum("free").cast(QTY_SUM).alias("free"))
    cab_free = via_cab.select("request_id", *keys).join(cab_totals, keys) \
        .select("request_id", "location_id", "drug_id", "free", F.lit("cabinet").alias("source"))
    store_free = no_cab.join(store_totals, ["drug_id", "period_year", "period_month"]) \
        .select("request_id", "location_id", "drug_id", "free", F.lit("store").alias("source"))
    unknown = known.where(F.col("dept_id").isNull()).select(
        "request_id", F.lit(None).cast("string").alias("location_id"), F.lit(None).cast("string").alias("drug_id"),
        F.lit(None).cast(QTY_SUM).alias("free"), F.lit("unknown_stay").alias("source"))
    return cab_free.unionByName(store_free).unionByName(unknown)


QTY_SUM = "decimal(24,3)"


def payer_formulary(stock_lots: DataFrame, departments: DataFrame) -> DataFrame:
    """Inpatient stores and the distinct drugs they hold (on hand > 0) per period."""
    stores = departments.where((F.col("kind") == 2) & (F.col("inpatient_store") == 1) & live()) \
        .select(F.col("dept_id").alias("store_id"), F.col("name").alias("store_name"))
    lots = stock_lots.where(live() & F.col("cabinet_id").isNull() & (F.col("on_hand") > 0))
    return lots.join(stores, "store_id").select("store_id", "store_name", "period_year", "period_month",
                                                "drug_id").distinct()


def stay_profile(stays: DataFrame, patients: DataFrame, departments: DataFrame, day=None) -> DataFrame:
    """Stay with patient, department and payer, the patient's other records, and a same-day flag.

    ``other_records`` lists the patient's other live records (sorted), the
    closest thing in the tables to child and second-card records.
    ``examined_on_day`` is true when the stay was admitted on ``day``
    (default: the stay's patient's latest admission day).
    """
    s = stays.where(live())
    recs = s.groupBy("patient_id").agg(F.array_sort(F.collect_set("record_id")).alias("recs"),
                                       F.max(F.to_date("admitted_at")).alias("latest_day"))
    d = departments.select("dept_id", F.col("name").alias("dept_name"))
    j = s.join(patients.select("patient_id", _full_name().alias("patient_name"), "birth_date", "sex"),
               "patient_id", "left").join(d, "dept_id", "left").join(recs, "patient_id", "left")
    target = F.col("latest_day") if day is None else F.lit(day).cast("date")
    return j.select(
        "record_id", "patient_id", "visit_id", "patient_name", "birth_date", "sex", "dept_id", "dept_name",
        "payer_id", "card_no", "inpatient",
        F.filter("recs", lambda x: x != F.col("record_id")).alias("other_records"),
        (F.to_date("admitted_at") == target).alias("examined_on_day"))


def catalog_lookup(staff: DataFrame, services: DataFrame, departments: DataFrame, stock_lots: DataFrame,
                   keys: DataFrame | None = None) -> DataFrame:
    """Bulk point lookups: one row per (kind, code) with a name and the kind's details.

    Kinds: ``staff`` (with department name), ``department`` (treating ones),
    ``service`` (with tariffs), ``service_type`` and ``drug`` (latest lot
    prices).  ``keys`` (kind, code), when given, restricts the answer by a
    semi join; otherwise every code is returned.
    """
    d = departments.select("dept_id", F.col("name").alias("dept_name"))
    staff_rows = staff.join(d, "dept_id", "left").select(
        F.lit("staff").alias("kind"), F.col("staff_id").alias("code"), _full_name().alias("name"),
        F.to_json(F.struct("dept_id", "dept_name", "licence_no", "status")).alias("details"))
    dept_rows = departments.where((F.col("treats") == 1) & live()).select(
        F.lit("department").alias("kind"), F.col("dept_id").alias("code"), F.col("name"),
        F.to_json(F.struct("kind", "pharmacy_kind")).alias("details"))
    svc_rows = services.select(
        F.lit("service").alias("kind"), F.col("service_id").alias("code"), F.trim("name").alias("name"),
        F.to_json(F.struct("type_id", "parent_id", "insured_price", "list_price", "premium_price")).alias("details"))
    type_rows = services.select("type_id").distinct().select(
        F.lit("service_type").alias("kind"), F.col("type_id").alias("code"), F.col("type_id").alias("name"),
        F.lit(None).cast("string").alias("details"))
    latest = stock_lots.groupBy("drug_id").agg(
        F.max(F.struct("period_year", "period_month", "lot_id", "price", "insured_price", "cost")).alias("m"))
    drug_rows = latest.select(
        F.lit("drug").alias("kind"), F.col("drug_id").alias("code"), F.col("drug_id").alias("name"),
        F.to_json(F.struct(F.col("m.price").alias("price"), F.col("m.insured_price").alias("insured_price"),
                           F.col("m.cost").alias("cost"))).alias("details"))
    out = staff_rows.unionByName(dept_rows).unionByName(svc_rows).unionByName(type_rows).unionByName(drug_rows)
    if keys is not None:
        out = out.join(keys.select("kind", "code"), ["kind", "code"], "left_semi")
    return out


def service_history(service_orders: DataFrame, staff: DataFrame, services: DataFrame) -> DataFrame:
    """Each placement of live order lines, newest first, with the ordering clerk and the lines placed.

    A placement is one order at one second (``ordered_at`` cut to the
    second).  Its lines carry the service name and tariffs, in line order.
    The lines of one placement are few, so they are gathered with a grouped
    ``collect_list``; the final order is a distributed range sort.
    """
    clerk = staff.select("staff_id", F.concat_ws(" ", "family_name", "given_name").alias("staff_name"))
    names = services.select("service_id", F.trim("name").alias("service_name"), "insured_price", "list_price",
                            "premium_price")
    lines = service_orders.where(live()).select(
        "patient_id", "visit_id", "record_id", "order_id", "staff_id", "line_id", "service_id", "quantity",
        "unit_price", "amount", F.date_trunc("second", "ordered_at").cast("timestamp_ntz").alias("placed_at"))
    lines = lines.join(names, "service_id", "left")
    placed = lines.groupBy("patient_id", "visit_id", "record_id", "order_id", "placed_at", "staff_id").agg(
        F.array_sort(F.collect_list(F.struct(
            "line_id", "service_id", "service_name", "quantity", "unit_price", "amount", "insured_price",
            "list_price", "premium_price"))).alias("lines"))
    return placed.join(clerk, "staff_id", "left").select(
        "patient_id", "visit_id", "record_id", "order_id", "placed_at", "staff_id", "staff_name", "lines") \
        .orderBy(F.col("placed_at").desc_nulls_last(), F.col("order_id").desc(), F.col("record_id"))


def signature_trail(signs: DataFrame, patient_id: str | None = None) -> DataFrame:
    """The signing log: one row per sign-sheet request, newest first, unknown times last.

    ``signed_at`` is the request's arrival time as ``dd/MM/yyyy HH:mm:ss``
    (UTC).  A ``patient_id`` keeps one patient's rows (case-insensitive).
    """
    s = signs
    if patient_id not in (None, ""):
        s = s.where(F.col("patient_id") == patient_id.strip().upper())
    return s.select("request_id", "patient_id", "record_id", "sheet_id",
                    F.col("body_map").getItem("SignStatus").try_cast("int").alias("sign_status"),
                    F.date_format(utc_wall_clock("received_at"), "dd/MM/yyyy HH:mm:ss").alias("signed_at"),
                    "received_at") \
        .orderBy(F.col("received_at").desc_nulls_last(), F.col("request_id").desc())
