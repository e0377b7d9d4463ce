"""Service-order requests: expansion, pricing, lock and duplicate checks, cancellation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.functions.columns import MONEY, QTY, live
from wardflow.sources.request_parts import service_lines
from wardflow.sources.requests import code

STAY_KEY = ["patient_id", "visit_id", "record_id"]


def expand_service_lines(reqs: DataFrame, services: DataFrame, patients: DataFrame,
                         as_of_time: str = "08:00:00") -> DataFrame:
    """Merged service lines plus each parent's usable, sex-compatible child services.

    Identical entries (service, time, cover and premium flags) merge with
    their quantities summed (a missing quantity counts 1).  A time of exactly
    midnight takes ``as_of_time``.  A child already requested is not added.
    """
    return wanted_lines(reqs, services, patients, as_of_time) \
        .select("request_id", "service_id", "from_date", "quantity", "is_child")


def wanted_lines(reqs: DataFrame, services: DataFrame, patients: DataFrame,
                 as_of_time: str = "08:00:00") -> DataFrame:
    """The lines of ``expand_service_lines`` with their stay, order and flags.

    A child is covered when its parent is said to be, and never premium.
    """
    head = ["request_id", *STAY_KEY, "order_id"]
    lines = service_lines(reqs.where(F.col("kind") == "service-order")).where(F.col("service_id").isNotNull())
    qty = F.coalesce(F.col("quantity"), F.lit(1).cast(QTY))
    merged = lines.groupBy(*head, "service_id", "from_date", "is_hi", "is_service") \
        .agg(F.sum(qty).cast(QTY).alias("quantity"))
    midnight = F.date_format("from_date", "HH:mm:ss.SSSSSS") == "00:00:00.000000"
    when = F.when(midnight, F.to_timestamp_ntz(F.concat(F.date_format("from_date", "yyyy-MM-dd"),
                                                        F.lit(" " + as_of_time)))).otherwise(F.col("from_date"))
    merged = merged.withColumn("from_date", when)
    parents = merged.select(*head, F.col("service_id").alias("parent_id"), "from_date", "quantity",
                            F.coalesce("is_hi", F.lit(False)).alias("is_hi"), F.lit(False).alias("is_service"))
    sex = patients.select("patient_id", F.col("sex").alias("patient_sex"))
    kids = services.where((F.col("usable") == 1) & F.col("parent_id").isNotNull()) \
        .select("service_id", "parent_id", F.col("sex").alias("child_sex"))
    children = parents.join(kids, "parent_id").join(sex, "patient_id", "left") \
        .where(F.col("child_sex").isNull() | (F.col("child_sex") == F.col("patient_sex")))
    requested = lines.select("request_id", "service_id").distinct()
    children = children.join(requested, ["request_id", "service_id"], "left_anti")
    columns = [*head, "service_id", "from_date", "quantity", "is_hi", "is_service"]
    return merged.select(*columns, F.lit(False).alias("is_child")) \
        .unionByName(children.select(*columns, F.lit(True).alias("is_child")))


def price_service_lines(reqs: DataFrame, stays: DataFrame, services: DataFrame,
                        laygiadan: int = 0, laygiadv: int = 0) -> DataFrame:
    """Unit price and surcharge of each requested service line.

    Insured payers ('01', '02'): an uncovered line takes the list price, a
    premium line the premium price, otherwise the list or insurance price by
    the ``laygiadan`` switch; the surcharge is the positive gap between the
    premium (or list) price and the insurance price.  Other payers take the
    premium price when ``laygiadv`` is 1 and the line is premium, else the
    list price, and no surcharge.
    """
    lines = service_lines(reqs.where(F.col("kind") == "service-order"))
    return priced(lines, stays, services, laygiadan, laygiadv).select("request_id", "service_id", "unit_price", "surcharge")


def priced(lines: DataFrame, stays: DataFrame, services: DataFrame, laygiadan: int = 0, laygiadv: int = 0) -> DataFrame:
    """``lines`` with the unit price and surcharge that ``price_service_lines`` describes."""
    payer = stays.select(F.upper("patient_id").alias("patient_id"), "visit_id", "record_id", "payer_id") \
        .dropDuplicates(STAY_KEY)
    prices = services.select("service_id", "list_price", "insured_price", "premium_price")
    j = lines.join(payer, STAY_KEY, "left").join(prices, "service_id", "left")
    insured = F.coalesce(F.col("payer_id").isin("01", "02"), F.lit(False))
    uncovered = F.coalesce(F.col("is_hi") == F.lit(False), F.lit(False))
    premium = F.coalesce(F.col("is_service"), F.lit(False))
    insured_price = (F.when(uncovered, F.col("list_price"))
                     .when(premium, F.col("premium_price"))
                     .when(F.lit(laygiadan == 1), F.col("list_price"))
                     .otherwise(F.col("insured_price")))
    other_price = F.when(F.lit(laygiadv == 1) & premium, F.col("premium_price")).otherwise(F.col("list_price"))
    base = F.when(premium, F.col("premium_price")).otherwise(F.col("list_price"))
    gap = base - F.col("insured_price")
    surcharge = F.when(insured, F.when(gap < 0, F.lit(0)).otherwise(gap)).otherwise(F.lit(0))  # NULL prices give NULL
    return j.select(*(j[name] for name in lines.columns),
                    F.when(insured, insured_price).otherwise(other_price).cast(MONEY).alias("unit_price"),
                    surcharge.cast(MONEY).alias("surcharge"))


def check_locked_lines(reqs: DataFrame, service_orders: DataFrame, children: DataFrame | None = None,
                       own_stay: bool = False) -> DataFrame:
    """Order changes that would drop or alter paid or performed lines.

    ``children`` are lines of ``wanted_lines`` that count as requested too.  With
    ``own_stay`` lines that another stay has under the same order id don't matter.
    """
    keys = ["order_id", *(STAY_KEY if own_stay else [])]
    r = reqs.where(F.col("kind") == "service-order").withColumn("order_id", code("ParaClinReqCode")).select("request_id", *keys)
    entries = service_lines(reqs.where(F.col("kind") == "service-order")) \
        .where(F.col("service_id").isNotNull()).select("request_id", "service_id", "line_no", "quantity", "is_hi")
    if children is not None:
        entries = entries.unionByName(children.select("request_id", "service_id", F.lit(0).alias("line_no"), "quantity", "is_hi"))
    entries = entries.groupBy("request_id", "service_id").agg(F.min(F.struct(
            "line_no", F.coalesce(F.col("quantity"), F.lit(1).cast(QTY)).alias("qty"),
            F.col("is_hi"))).alias("e"))
    locked = service_orders.where(live() & ((F.col("paid") == 1) | (F.col("execution_state") == 1))) \
        .withColumn("patient_id", F.upper("patient_id")).select(*keys, "service_id", "quantity", "covered")
    j = r.join(locked, keys).join(entries, ["request_id", "service_id"], "left")
    dropped = F.col("e").isNull()
    changed = ~F.col("e.qty").eqNullSafe(F.col("quantity")) | \
        (F.coalesce(F.col("e.is_hi"), F.lit(False)) != (F.col("covered") == 1))
    rule = F.when(dropped, "dropped").when(changed, "changed")
    out = j.select("request_id", "service_id", rule.alias("rule")).where(F.col("rule").isNotNull())
    return out.groupBy("request_id", "service_id").agg(F.min("rule").alias("rule"))


def check_pending_duplicate(reqs: DataFrame, service_orders: DataFrame, services: DataFrame) -> DataFrame:
    """Requested result-requiring services the stay already has pending at another time."""
    lines = service_lines(reqs.where(F.col("kind") == "service-order")).where(F.col("service_id").isNotNull())
    needs = services.where(F.col("needs_result") == 1).select("service_id")
    lines = lines.join(needs, "service_id", "left_semi")
    pending = service_orders.where(live() & (F.col("execution_state") == 0)).select(
        F.upper("patient_id").alias("patient_id"), "visit_id", "record_id", "service_id",
        F.col("ordered_at").alias("pending_at"),
        F.concat("period_year", "period_month").alias("pending_period"))
    j = lines.join(pending, [*STAY_KEY, "service_id"])
    hit = (F.col("pending_at") != F.col("from_date")) & \
        (F.col("pending_period") >= F.date_format("from_date", "yyyyMM"))
    return j.where(hit).select("request_id", "service_id").distinct()


def cancel_services(reqs: DataFrame, stays: DataFrame, service_orders: DataFrame,
                    services: DataFrame) -> DataFrame:
    """Verdict per cancel-service request, applied in arrival order.

    Targets are the live lines of the order and stay with the service, plus
    the order's live lines of its child services.  A request fails ('error')
    without an active stay or a live line of the service itself; it warns when
    a target is paid or performed; otherwise it succeeds and deletes its
    targets.

    Arrival order matters only through deletions, and locked lines are never
    deleted, so the sequential result follows from two keyed aggregations:
    per stay, order and service, the first candidate request succeeds and later
    ones find nothing left; a child service's requests after its parent's success
    find nothing left either.  Services are one level deep.
    """
    r = reqs.where(F.col("kind") == "cancel-service").select(
        "request_id", "seq", "patient_id", "record_id",
        code("ParaClinReqCode").alias("order_id"), code("PCReqDltVoucherNo").alias("service_id"))
    active = stays.where(live() & (F.coalesce(F.col("discharged"), F.lit(0)) <= 0)) \
        .select(F.upper("patient_id").alias("patient_id"), "record_id").distinct() \
        .withColumn("stay_ok", F.lit(True))
    parent_of = services.select("service_id", "parent_id")
    lines = service_orders.where(live()).select(
        "order_id", "service_id", F.upper("patient_id").alias("patient_id"), "record_id",
        ((F.col("paid") == 1) | (F.col("execution_state") == 1)).alias("locked"))
    own = lines.groupBy("order_id", "service_id", "patient_id", "record_id").agg(
        F.count(F.lit(1)).alias("own_n"), F.max("locked").alias("own_locked"))
    child_lines = lines.join(parent_of.where(F.col("parent_id").isNotNull()), "service_id") \
        .groupBy("order_id", "parent_id", F.col("service_id").alias("child_id"), "patient_id", "record_id").agg(
            F.count(F.lit(1)).alias("child_n"), F.max("locked").alias("child_locked"))
    child_tot = child_lines.groupBy("order_id", F.col("parent_id").alias("service_id")).agg(
        F.max("child_locked").alias("any_child_locked"))
    j = r.join(active, ["patient_id", "record_id"], "left") \
        .join(own, ["order_id", "service_id", "patient_id", "record_id"], "left") \
        .join(child_tot, ["order_id", "service_id"], "left") \
        .join(parent_of, "service_id", "left")
    base = (F.when(~F.coalesce(F.col("stay_ok"), F.lit(False)), "error")
            .when(F.coalesce(F.col("own_n"), F.lit(0)) == 0, "error")
            .when(F.coalesce(F.col("own_locked"), F.lit(False))
                  | F.coalesce(F.col("any_child_locked"), F.lit(False)), "warning")
            .otherwise("candidate"))
    j = j.withColumn("base", base)
    cand = j.where(F.col("base") == "candidate")
    first_top = cand.groupBy("order_id", "service_id").agg(F.min("seq").alias("first_seq"))
    parent_first = first_top.select("order_id", F.col("service_id").alias("parent_id"),
                                    F.col("first_seq").alias("parent_seq"))
    j = j.join(parent_first, ["order_id", "parent_id"], "left")
    alive = F.col("parent_seq").isNull() | (F.col("seq") < F.col("parent_seq"))
    j = j.withColumn("base", F.when((F.col("base") != "error") & ~alive, "error").otherwise(F.col("base")))
    own_key = ["order_id", "service_id", "patient_id", "record_id"]
    firsts = j.where(F.col("base") == "candidate").groupBy(*own_key).agg(F.min("seq").alias("win_seq"))
    j = j.join(firsts, own_key, "left")
    status = F.when(F.col("base") != "candidate", F.col("base")) \
        .when(F.col("seq") == F.col("win_seq"), "success").otherwise("error")
    j = j.withColumn("status", status)
    # Children of a successful request already deleted by an earlier child success do not count.
    succ = j.where(F.col("status") == "success")
    # The order's first success for a parent service takes the child lines of all its stays.
    child_wins = succ.select("order_id", F.col("service_id").alias("child_id"), "patient_id", "record_id",
                             F.col("seq").alias("child_seq"))
    kids = child_lines.join(child_wins, ["order_id", "child_id", "patient_id", "record_id"], "left") \
        .join(parent_first, ["order_id", "parent_id"])
    counted = succ.select("request_id", "order_id", "service_id", "seq").join(
        kids.select("order_id", F.col("parent_id").alias("service_id"), F.col("parent_seq").alias("seq"), "child_n",
                    "child_seq"), ["order_id", "service_id", "seq"]) \
        .where(F.col("child_seq").isNull() | (F.col("child_seq") > F.col("seq"))) \
        .groupBy("request_id").agg(F.sum("child_n").alias("kids_n"))
    out = j.join(counted, "request_id", "left")
    cancelled = F.when(F.col("status") == "success",
                       F.col("own_n") + F.coalesce(F.col("kids_n"), F.lit(0))).otherwise(0)
    return out.select("request_id", "order_id", "service_id", "status", cancelled.cast("int").alias("cancelled"))


def check_repeat_interval(reqs: DataFrame, service_orders: DataFrame, services: DataFrame, patients: DataFrame,
                          stays: DataFrame) -> DataFrame:
    """Insured services requested sooner than the service's minimum gap for the same person.

    Only insured stays (payer '01' or '02') and services insurance pays for
    (positive insurance price) with a minimum gap are checked.  The person
    is the stay's insurance card; without one, every patient id sharing the
    patient's national id; without that, the patient.  Stored orders are
    searched in the stay's period and ``min(ceil(max_gap / 28), 6)`` earlier
    months; the latest one may be later than the request.  One row per
    failing request, reporting the lowest failing service code.

    Person keys and months are turned into equality keys (an order carries
    every key it can be found by; a request looks in each of its months), so
    the search is an equi-join on (person, service, period) after the stored
    orders are reduced to their latest date per key.
    """
    keys = ["patient_id", "visit_id", "record_id"]
    r = service_lines(reqs.where(F.col("kind") == "service-order")).where(F.col("service_id").isNotNull())
    st = stays.select(F.upper("patient_id").alias("patient_id"), "visit_id", "record_id", "payer_id",
                      F.trim("card_no").alias("card"), "period_year", "period_month").dropDuplicates(keys)
    r = r.join(st, keys).where(F.col("payer_id").isin("01", "02"))
    gaps = services.where((F.col("min_gap_days") > 0) & (F.col("insured_price") > 0)) \
        .select("service_id", "min_gap_days")
    r = r.join(gaps, "service_id")
    nid = patients.select(F.upper(F.trim("patient_id")).alias("patient_id"),
                          F.when(F.trim("national_id") != "", F.trim("national_id")).alias("nid"))
    r = r.join(nid, "patient_id", "left")
    person = F.when(nonempty_col("card"), F.struct(F.lit("card").alias("t"), F.col("card").alias("v"))) \
        .when(F.col("nid").isNotNull(), F.struct(F.lit("nid").alias("t"), F.col("nid").alias("v"))) \
        .otherwise(F.struct(F.lit("pid").alias("t"), F.col("patient_id").alias("v")))
    r = r.withColumn("person", person)
    max_gap = F.max("min_gap_days").over(Window.partitionBy("request_id"))
    r = r.withColumn("months", F.least(F.ceil(max_gap / 28), F.lit(6)).cast("int"))
    idx = F.col("period_year").try_cast("int") * 12 + F.col("period_month").try_cast("int") - 1
    r = r.withColumn("idx0", idx).select("*", F.explode(F.sequence(F.col("idx0") - F.col("months"), F.col("idx0")))
                                          .alias("idx"))
    # Stored orders: the latest order date per (person key, service, month).
    o = service_orders.where(live()).select(F.upper("patient_id").alias("patient_id"), "visit_id", "record_id",
                                            "service_id", F.to_date("ordered_at").alias("day"),
                                            (F.col("period_year").try_cast("int") * 12
                                             + F.col("period_month").try_cast("int") - 1).alias("idx"))
    o = o.join(gaps.select("service_id"), "service_id", "left_semi")
    o = o.join(st.select(*keys, "card"), keys, "left").join(nid, "patient_id", "left")
    pkeys = F.filter(F.array(
        F.when(nonempty_col("card"), F.struct(F.lit("card").alias("t"), F.col("card").alias("v"))),
        F.when(F.col("nid").isNotNull(), F.struct(F.lit("nid").alias("t"), F.col("nid").alias("v"))),
        F.struct(F.lit("pid").alias("t"), F.col("patient_id").alias("v"))), lambda x: x.isNotNull())
    latest = o.select("service_id", "idx", "day", F.explode(pkeys).alias("person")) \
        .groupBy("person", "service_id", "idx").agg(F.max("day").alias("last_day"))
    hit = r.join(latest, ["person", "service_id", "idx"]) \
        .groupBy("request_id", "service_id", "from_date", "min_gap_days").agg(F.max("last_day").alias("last_day"))
    bad = hit.where(F.datediff(F.to_date("from_date"), F.col("last_day")) < F.col("min_gap_days"))
    return bad.groupBy("request_id").agg(F.min(F.struct("service_id", "last_day", "min_gap_days", "from_date"))
                                         .alias("v")) \
        .select("request_id", F.col("v.service_id").alias("service_id"), F.col("v.last_day").alias("last_day"),
                F.col("v.min_gap_days").alias("min_gap_days"), F.to_date("v.from_date").alias("requested_day"))


def nonempty_col(name: str):
    return F.col(name).isNotNull() & (F.col(name) != "")


def can_cancel_service(reqs: DataFrame, stays: DataFrame, service_orders: DataFrame,
                       voucher_lines: DataFrame) -> DataFrame:
    """First reason, in a fixed order, why an ordered service may not be cancelled (NULL: none).

    In order: 'discharged', 'no_order' (no live line of that service in the
    order), 'paid', 'performed', 'sampled', 'in_progress', then 'supplies'
    when supplies issued on the line's sheet (tag 'TVT') net of dispensed
    surgery and cabinet returns are above 0.
    """
    r = reqs.where(F.col("kind") == "cancel-service").select(
        "request_id", "patient_id", "record_id", code("ParaClinReqCode").alias("order_id"),
        code("PCReqDltVoucherNo").alias("service_id"))
    # Order ids repeat across stays, so a line is found by its patient and record too.
    key = ["patient_id", "record_id", "order_id", "service_id"]
    st = stays.groupBy(F.upper("patient_id").alias("patient_id"), "record_id").agg(
        F.max(F.coalesce(F.col("discharged") > 0, F.lit(False))).alias("is_discharged"))
    lines = service_orders.where(live()).withColumn("patient_id", F.upper("patient_id")).groupBy(*key).agg(
        F.max(F.col("paid") == 1).alias("paid"), F.max(F.col("execution_state") == 1).alias("performed"),
        F.max(F.col("execution_state") == 2).alias("sampled"), F.max(F.col("execution_state") == 3).alias("in_progress"),
        F.collect_set("sheet_id").alias("sheets"))
    supplies = voucher_lines.where(live() & (F.col("tag") == "TVT") & F.col("sheet_id").isNotNull()).groupBy("sheet_id") \
        .agg(F.sum(F.when(F.col("movement") == "xbb", F.col("quantity"))
                   .when(F.col("movement").isin("tto", "ttt") & (F.col("dispensed") == 1), -F.col("quantity"))
                   .otherwise(0)).alias("net"))
    j = r.join(st, ["patient_id", "record_id"], "left").join(lines, key, "left")
    sheet_net = j.select("request_id", F.explode_outer("sheets").alias("sheet_id")).join(supplies, "sheet_id") \
        .groupBy("request_id").agg(F.sum("net").alias("net"))
    j = j.join(sheet_net, "request_id", "left")
    w = (F.when(F.coalesce("is_discharged", F.lit(False)), "discharged")
         .when(F.col("sheets").isNull(), "no_order"))
    for flag in ("paid", "performed", "sampled", "in_progress"):
        w = w.when(F.coalesce(F.col(flag), F.lit(False)), flag)
    w = w.when(F.coalesce(F.col("net") > 0, F.lit(False)), "supplies")
    return j.select("request_id", "order_id", "service_id", w.alias("warning"))
