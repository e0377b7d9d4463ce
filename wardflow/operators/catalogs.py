"""Catalog feeds sent to the medical-record system.

Each feed is a projection of one catalog with the record system's column
names.  A feed takes an optional ``code``: NULL or '' means every row,
otherwise rows whose code column equals it.  Feeds return rows; batching for
delivery is ``catalog_batches``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import empty_to_null, live, nonempty


def _by_code(df: DataFrame, column: str, code: str | None) -> DataFrame:
    return df if code in (None, "") else df.where(F.col(column) == code)


def feed_department(departments: DataFrame, code: str | None = None) -> DataFrame:
    """Clinical departments (kind 1) with their department type."""
    kind = F.col("pharmacy_kind")
    dtype = (F.when(kind == 3, "OEXM").when(kind == 4, "INUN").when(kind == 5, "PACL")
             .otherwise("FUDE"))
    df = _by_code(departments.where(F.col("kind") == 1), "dept_id", code)
    return df.select(
        F.col("dept_id").alias("DepartmentCode"),
        F.coalesce(F.col("name"), F.lit("")).alias("DepartmentName"),
        dtype.alias("DepartmentType"),
        live().alias("Active"))


def feed_employee(staff: DataFrame, code: str | None = None) -> DataFrame:
    """Staff with full name, sex code, contacts and practising licence."""
    sex = F.when(F.col("sex") == 1, 1).when(F.col("sex") == 0, 2).otherwise(3)
    return _by_code(staff, "staff_id", code).select(
        F.col("staff_id").alias("EmployeeCode"),
        F.concat(F.col("family_name"), F.lit(" "), F.col("given_name")).alias("EmployeeName"),
        sex.cast("int").alias("Sex"),
        empty_to_null("phone").alias("Phone"),
        empty_to_null("email").alias("Email"),
        F.col("dept_id").alias("DepartmentCode"),
        F.coalesce(F.col("status") == "1", F.lit(False)).alias("Active"),
        F.col("licence_no").alias("CoPCode"))


def feed_storehouse(departments: DataFrame, code: str | None = None) -> DataFrame:
    """Drug stores (kind 2): outpatient and insurance flags."""
    ips = F.col("inpatient_store")
    df = _by_code(departments.where(F.col("kind") == 2), "dept_id", code)
    return df.select(
        F.col("dept_id").alias("StoreCode"),
        F.col("name").alias("StoreName"),
        F.when(ips.isNotNull() & (ips != 1), 1).otherwise(0).cast("int").alias("IsOutPatient"),
        F.coalesce(F.col("pharmacy_kind") == 1, F.lit(False)).alias("IsHI"),
        F.coalesce(F.col("deleted") == 1, F.lit(False)).alias("IsBlocked"))


def feed_bed(beds: DataFrame, code: str | None = None) -> DataFrame:
    """One row per (bed, department); the smallest (name, blocked) wins.

    A grouped ``min`` over a struct picks the winner with a partial
    (map-side) aggregate instead of sorting each group.
    """
    df = _by_code(beds, "bed_id", code)
    best = df.groupBy("bed_id", "dept_id").agg(
        F.min(F.struct(F.col("name"), F.col("blocked"))).alias("w"))
    return best.select(
        F.col("bed_id").alias("BedCode"),
        F.col("dept_id").alias("RoomNo"),
        F.col("w.name").alias("BedName"),
        F.lit("G").alias("BedType"),
        (F.coalesce(F.col("w.blocked"), F.lit(0)) != 0).alias("IsBlocked"))


# Service type code -> the record system's service kind.
SERVICE_KINDS = {
    "MU": "MAU",
    "PT": "PTTT",
    "TT": "PTTT",
    "XN": "XN",
    "OX": "OXY",
    "HA": "CDHA",
    "CN": "TDCN",
}


def service_kind(type_col) -> F.Column:
    expr = None
    for type_id, kind in SERVICE_KINDS.items():
        expr = (F.when(type_col == type_id, kind) if expr is None
                else expr.when(type_col == type_id, kind))
    return expr.otherwise("")


def feed_service_type(services: DataFrame, code: str | None = None) -> DataFrame:
    """Distinct service types with the record system's service kind."""
    types = _by_code(services, "type_id", code).select("type_id").distinct()
    return types.select(F.col("type_id").alias("ServiceTypeCode"),
                        service_kind(F.col("type_id")).alias("V_ServiceKind"))


def feed_service(services: DataFrame, code: str | None = None) -> DataFrame:
    """Services with usability and result flags.

    ``IsHI`` marks services insurance pays for: those with a positive
    insurance price.
    """
    usable_ok = (F.col("usable") == 1) & (F.col("approved") == 1)
    return _by_code(services, "service_id", code).select(
        F.col("service_id").alias("ServiceCode"),
        F.col("name").alias("ServiceName"),
        F.col("type_id").alias("ServiceTypeCode"),
        F.col("parent_id").alias("ParentCode"),
        (~F.coalesce(usable_ok, F.lit(False))).alias("IsBlocked"),
        F.coalesce(F.col("needs_result") == 1, F.lit(False)).alias("IsResultRequired"),
        F.coalesce(F.col("insured_price") > 0, F.lit(False)).alias("IsHI"))


def feed_drug(stock_lots: DataFrame, code: str | None = None) -> DataFrame:
    """Drug master derived from the stock lots (the tables carry no drug catalog).

    One row per drug: the lot count, whether any lot has an insurance price
    (``IsHI``), and the prices of the lot with the latest period and highest
    lot id.  ``IsBlocked`` is true when every lot of the drug is deleted or
    banned (priority '2').
    """
    df = _by_code(stock_lots, "drug_id", code)
    usable = live() & (F.coalesce(F.col("priority"), F.lit("")) != "2")
    latest = F.struct(F.col("period_year"), F.col("period_month"), F.col("lot_id"),
                      F.col("price"), F.col("insured_price"), F.col("cost"))
    agg = df.groupBy("drug_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.max(F.coalesce(F.col("insured_price") > 0, F.lit(False))).alias("IsHI"),
        F.max(usable).alias("any_usable"),
        F.max(latest).alias("latest"))
    return agg.select(
        F.col("drug_id").alias("InvCode"),
        F.col("latest.price").alias("Price"),
        F.col("latest.insured_price").alias("InsuredPrice"),
        F.col("latest.cost").alias("Cost"),
        F.col("lots").alias("LotCount"),
        (~F.col("any_usable")).alias("IsBlocked"),
        F.col("IsHI"))


def _code_name_pairs(df: DataFrame) -> DataFrame:
    """(code, name, traditional) pairs from the six diagnosis columns."""
    main = df.select(F.col("icd").alias("code"), F.col("diagnosis").alias("name"),
                     F.lit(False).alias("traditional"))
    trad = df.select(F.col("icd_traditional").alias("code"),
                     F.col("diagnosis_traditional").alias("name"),
                     F.lit(True).alias("traditional"))
    codes = F.split(F.coalesce(F.col("icd_secondary"), F.lit("")), ";")
    names = F.split(F.coalesce(F.col("diagnosis_secondary"), F.lit("")), ";")
    sec = df.select(F.posexplode(codes).alias("pos", "code"), names.alias("names")) \
        .select(F.col("code"), F.get(F.col("names"), F.col("pos")).alias("name"),
                F.lit(False).alias("traditional"))
    return main.unionByName(trad).unionByName(sec)


def feed_icd(stays: DataFrame, treatments: DataFrame, code: str | None = None) -> DataFrame:
    """Diagnosis codes in use, sorted by code (the tables carry no ICD catalog).

    Codes come from the stays' and treatment sheets' diagnosis columns.  Each
    code takes its greatest non-empty name; ``IsTraditional`` when the code
    was used as a traditional diagnosis.  Live codes are ``Active``.
    """
    cols = ["icd", "diagnosis", "icd_secondary", "diagnosis_secondary", "icd_traditional",
            "diagnosis_traditional", "deleted"]
    pairs = _code_name_pairs(stays.select(*cols)).unionByName(
        _code_name_pairs(treatments.select(*cols)))
    pairs = pairs.withColumn("code", F.trim("code")).where(nonempty("code"))
    pairs = _by_code(pairs, "code", code)
    agg = pairs.groupBy("code").agg(
        F.max(F.when(F.trim("name") != "", F.trim("name"))).alias("name"),
        F.max("traditional").alias("traditional"))
    return agg.select(
        F.col("code").alias("ICDCode"),
        F.coalesce(F.col("name"), F.lit("")).alias("ICDName"),
        F.lit(False).alias("IsBlocked"),
        F.lit(True).alias("Active"),
        F.col("traditional").alias("IsTraditional"),
        F.lit("").alias("ParentCode")).orderBy("ICDCode")


def feed_address_catalogs(patients: DataFrame) -> DataFrame:
    """Province, district and ward codes in use, one row per (level, code).

    The tables carry wards only as six-character codes on patients; the
    province is the first two characters after the level letter and the
    district the first four, so the three levels are derived from one column.
    ``Level`` is 1 for province, 2 district, 3 ward; each row names its parent.
    """
    wards = patients.select(F.upper(F.trim("ward_id")).alias("ward")).where(nonempty("ward")).distinct()
    body = F.substring(F.col("ward"), 2, 5)
    province = F.concat(F.lit("T"), F.substring(body, 1, 2))
    district = F.concat(F.lit("H"), F.substring(body, 1, 4))
    levels = wards.select(
        F.explode(F.array(
            F.struct(F.lit(1).alias("Level"), province.alias("Code"), F.lit("VN").alias("ParentCode")),
            F.struct(F.lit(2).alias("Level"), district.alias("Code"), province.alias("ParentCode")),
            F.struct(F.lit(3).alias("Level"), F.col("ward").alias("Code"), district.alias("ParentCode")),
        )).alias("r")).select("r.*").distinct()
    return levels.withColumn("IsBlocked", F.lit(False))


def feed_minor_catalogs(patients: DataFrame, stays: DataFrame) -> DataFrame:
    """Country, ethnic group, occupation and room codes in use.

    One row per (catalog, code).  Country codes are upper-cased (some are
    stored in lower case).  The tables hold no academic-title or
    inventory-type columns, so those two catalogs are empty here.
    """
    def codes(df, column, catalog, upper=False):
        c = F.trim(F.col(column))
        c = F.upper(c) if upper else c
        return df.select(F.lit(catalog).alias("catalog"), c.alias("code")).where(nonempty("code"))

    out = (codes(patients, "country_id", "country", upper=True)
           .unionByName(codes(patients, "ethnic_id", "ethnic"))
           .unionByName(codes(patients, "occupation_id", "occupation"))
           .unionByName(codes(stays, "room_id", "room")))
    return out.distinct().withColumn("IsBlocked", F.lit(False))


BATCH_SIZE = 2000


def as_json_rows(feed: DataFrame, catalog: str) -> DataFrame:
    """A feed as (catalog, row) with each row as JSON text; NULL fields are kept."""
    row = F.to_json(F.struct(*[F.col(c) for c in feed.columns]), {"ignoreNullFields": "false"})
    return feed.select(F.lit(catalog).alias("catalog"), row.alias("row"))


def catalog_batches(feeds: dict[str, DataFrame], size: int = BATCH_SIZE, buckets: int = 64) -> DataFrame:
    """Cut every feed into numbered JSON batches of exactly ``size`` rows (the last may be short).

    Exact duplicate rows count once.  A global ordinal is built without a
    single-partition sort: rows are spread over ``buckets`` hash buckets, each
    bucket's row count gives it an offset (a running sum over a table of
    catalogs x buckets rows), and rows are numbered inside their bucket.  A
    batch then gathers at most ``size`` rows.
    """
    from pyspark.sql.window import Window

    rows = None
    for name, feed in feeds.items():
        part = as_json_rows(feed, name)
        rows = part if rows is None else rows.unionByName(part)
    rows = rows.distinct().withColumn("bucket", F.pmod(F.xxhash64("row"), F.lit(buckets)))
    counts = rows.groupBy("catalog", "bucket").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("catalog").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("offset", F.coalesce(F.sum("n").over(w), F.lit(0))).drop("n")
    inner = Window.partitionBy("catalog", "bucket").orderBy("row")
    numbered = rows.withColumn("rn", F.row_number().over(inner)) \
        .join(F.broadcast(offsets), ["catalog", "bucket"]) \
        .withColumn("ordinal", F.col("offset") + F.col("rn") - 1) \
        .withColumn("batch_no", F.floor(F.col("ordinal") / size).cast("int"))
    batches = numbered.groupBy("catalog", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "row"))).alias("items"))
    return batches.select(
        "catalog", "batch_no", F.size("items").cast("int").alias("row_count"),
        F.concat(F.lit("["), F.array_join(F.transform("items", lambda x: x["row"]), ","), F.lit("]"))
        .alias("payload"))


def sync_catalogs(batches: DataFrame, send, finished: DataFrame | None = None,
                  selected: str | None = None) -> DataFrame:
    """Deliver catalog batches in order and report status per catalog.

    ``send(catalog, batch_no, payload) -> bool`` is called inside the
    executors, batches in order and as they are read, so a catalog need not fit
    into memory; the first failed batch stops its catalog.  Catalogs listed in ``finished`` (a DataFrame
    with a ``catalog`` column) are skipped unless ``selected`` names one
    catalog, which is then sent again.  Returns (catalog, sent, failed_batch,
    status).
    """
    import pandas as pd

    todo = batches
    if selected:
        todo = todo.where(F.col("catalog") == selected)
    elif finished is not None:
        todo = todo.join(finished.select("catalog").distinct(), "catalog", "left_anti")

    def deliver(portions):
        name, sent, failed = None, 0, None

        def status():
            return pd.DataFrame({"catalog": [name], "sent": [sent], "failed_batch": pd.array([failed], "Int32"),
                                 "status": ["failed" if failed is not None else "finished"]})

        for pdf in portions:
            for row in pdf.itertuples(index=False):
                if row.catalog != name:
                    if name is not None:
                        yield status()
                    name, sent, failed = row.catalog, 0, None
                if failed is None:
                    if send(row.catalog, int(row.batch_no), row.payload):
                        sent += 1
                    else:
                        failed = int(row.batch_no)
        if name is not None:
            yield status()

    ordered = todo.select("catalog", "batch_no", "payload").repartition("catalog").sortWithinPartitions("catalog", "batch_no")
    return ordered.mapInPandas(deliver, "catalog string, sent int, failed_batch int, status string")
