"""Prescriptions against stock: voiding, lot allocation and their ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.functions.columns import QTY, live
from wardflow.functions.intervals import CHUNK_WIDTH, overlap, running_sums
from wardflow.operators.stock import LOT_KEY, free_qty, not_banned, with_location
from wardflow.session import ensure_checkpoint_dir_for
from wardflow.sources.request_parts import prescription_lines
from wardflow.sources.requests import code

POOL = ["drug_id", "location_kind", "location_id", "period_year", "period_month"]
SUM_QTY = "decimal(24,3)"


def void_prescriptions(reqs: DataFrame, stays: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """Verdict per void-prescription request, applied in arrival order.

    Needs a live, undischarged stay and a live voucher that is not dispensed,
    paid or being consolidated.  Only deletions carry state between requests,
    so per voucher the first candidate (by ``seq``) succeeds and any later one
    finds no live voucher: a grouped ``min(seq)``, no ordered pass.
    """
    r = reqs.where(F.col("kind") == "void-prescription").select(
        "request_id", "seq", "patient_id", "record_id", code("PresCode").alias("voucher_id"))
    active = stays.where(live() & (F.coalesce(F.col("discharged"), F.lit(0)) == 0)) \
        .select(F.upper("patient_id").alias("patient_id"), "record_id").distinct() \
        .withColumn("stay_ok", F.lit(True))
    v = voucher_lines.where(live()).groupBy("voucher_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max((F.col("dispensed") == 1) | (F.col("paid") == 1)
              | F.coalesce(F.col("edit_state").isin(4, 5), F.lit(False))).alias("locked"))
    j = r.join(active, ["patient_id", "record_id"], "left").join(v, "voucher_id", "left")
    reason = (F.when(~F.coalesce(F.col("stay_ok"), F.lit(False)), "stay")
              .when(F.coalesce(F.col("n"), F.lit(0)) == 0, "voucher")
              .when(F.coalesce(F.col("locked"), F.lit(False)), "locked"))
    j = j.withColumn("reason", reason)
    first = j.where(F.col("reason").isNull()).groupBy("voucher_id").agg(F.min("seq").alias("first_seq"))
    j = j.join(first, "voucher_id", "left")
    reason = F.when(F.col("reason").isNull() & (F.col("seq") != F.col("first_seq")), "voucher") \
        .otherwise(F.col("reason"))
    j = j.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return j.select("request_id", "voucher_id", F.when(ok, "success").otherwise("error").alias("status"),
                    "reason", F.when(ok, F.col("n")).otherwise(0).cast("int").alias("lines"))


# ---------------------------------------------------------------------------
# Lot allocation
# ---------------------------------------------------------------------------

def lot_order() -> list[Column]:
    """Lots are taken by priority (NULL last), then expiry text descending, then lot id."""
    return [F.col("priority").asc_nulls_last(), F.col("expiry").desc_nulls_last(), F.col("lot_id").asc()]


def pool_supply(stock_lots: DataFrame) -> DataFrame:
    """Usable lots with their free quantity and pool."""
    lots = with_location(stock_lots.where(live() & not_banned())).withColumn("free", free_qty())
    return lots.where(F.col("free") > 0)


def settle_requests(spark: SparkSession, demand: DataFrame, supply: DataFrame,
                    rejected_up_front: DataFrame,
                    chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Accept or reject each request as a serial all-or-nothing pass in ``seq`` order would.

    ``demand`` has one row per (request, pool) with the positive quantity
    asked.  Each round accepts every undecided request that fits even if all
    earlier undecided requests were accepted, and rejects every one that
    overflows counting only earlier accepted ones.  The earliest undecided
    request is always settled, so rounds end; with enough stock one round
    decides everything.  Between rounds the state is checkpointed to the
    cluster's checkpoint folder so lineage stays short.  Running sums per pool
    are taken in slices of ``chunk_width`` arrival numbers, so a pool holding
    most of the demand is still summed by many tasks.
    """
    status = demand.select("request_id", "seq").distinct().join(
        rejected_up_front.select("request_id").withColumn("status", F.lit("rejected")),
        "request_id", "left") \
        .withColumn("status", F.coalesce(F.col("status"), F.lit("undecided")))
    totals = supply.groupBy(*POOL).agg(F.sum("free").cast(SUM_QTY).alias("supply"))
    dem = demand.join(totals, POOL, "left").withColumn("supply", F.coalesce("supply", F.lit(0).cast(SUM_QTY)))
    # Demand and supply are fixed across rounds: settle them once in the checkpoint folder so
    # every round reads this small table instead of re-parsing the requests.
    dem = dem.checkpoint(eager=True)
    status = status.checkpoint(eager=True)
    order = [F.col("seq"), F.col("request_id")]
    undecided = status.where(F.col("status") == "undecided").count()
    while undecided:
        state = dem.join(status, ["request_id", "seq"])
        counted = F.when(F.col("status") != "rejected", F.col("qty"))
        accepted = F.when(F.col("status") == "accepted", F.col("qty"))
        state = running_sums(state, {"opt_before": counted, "strict_before": accepted}, POOL, order,
                             F.floor(F.col("seq") / chunk_width), include_current=False)
        per_req = state.groupBy("request_id").agg(
            F.min((F.col("opt_before") + F.col("qty")) <= F.col("supply")).alias("fits_all"),
            F.max((F.col("strict_before") + F.col("qty")) > F.col("supply")).alias("overflows"))
        new_status = status.join(per_req, "request_id", "left").withColumn(
            "status",
            F.when(F.col("status") != "undecided", F.col("status"))
            .when(F.coalesce(F.col("fits_all"), F.lit(True)), "accepted")
            .when(F.col("overflows"), "rejected")
            .otherwise("undecided")).select("request_id", "seq", "status")
        status = new_status.checkpoint(eager=True)
        before, undecided = undecided, status.where(F.col("status") == "undecided").count()
        if undecided == before:
            raise RuntimeError(f"a round of lot allocation settled none of {undecided} requests")
    return status


def fill_lots(lines: DataFrame, lots: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """Split accepted demand over lots in lot order: one row per (line, lot) that overlap.

    Lines are taken in arrival order (seq, request, line), lots in lot order;
    see ``functions.intervals.overlap`` for how this avoids a pairwise join.
    """
    taken = overlap(lines, lots, POOL, [F.col("seq"), F.col("request_id"), F.col("line_no")], lot_order(),
                    "qty", "free", ["request_id", "line_no"], ["lot_id"],
                    demand_chunk=F.floor(F.col("seq") / chunk_width))
    return taken.join(lots.select("lot_id", "price", "insured_price", "cost"), "lot_id") \
        .select("request_id", "line_no", "lot_id", F.col("amount").cast(QTY).alias("taken"), "price",
                "insured_price", "cost")


def allocate_lots(spark: SparkSession, reqs: DataFrame, stock_lots: DataFrame,
                  chunk_width: int = CHUNK_WIDTH, fill: bool = True) -> tuple[DataFrame | None, DataFrame]:
    """Allocate prescription lines to lots, all or nothing per request, in arrival order.

    Returns ``(allocations, verdicts)``: one allocation row per (accepted
    request, line, lot used) with the quantity taken and the lot's prices,
    and one verdict per request ('accepted', or 'rejected' with reason
    'shortage' or 'quantity' when a quantity does not parse).  With ``fill``
    False only the verdicts are computed and ``allocations`` is None.
    """
    lines = prescription_lines(reqs.where(F.col("kind") == "prescription")).select(
        "request_id", "seq", "line_no", *POOL, "quantity")
    # The parsed lines feed the rounds, the fill and the verdicts: parse the bodies once.
    lines = lines.checkpoint(eager=True)
    bad_qty = lines.where(F.col("quantity").isNull()).select("request_id").distinct()
    positive = lines.where(F.col("quantity") > 0).withColumnRenamed("quantity", "qty")
    demand = positive.groupBy("request_id", "seq", *POOL).agg(F.sum("qty").cast(SUM_QTY).alias("qty"))
    supply = pool_supply(stock_lots)
    status = settle_requests(spark, demand, supply, bad_qty, chunk_width=chunk_width)
    accepted = status.where(F.col("status") == "accepted").select("request_id")
    taken = fill_lots(positive.join(accepted, "request_id", "left_semi"), supply, chunk_width) if fill else None
    all_reqs = reqs.where(F.col("kind") == "prescription").select("request_id")
    verdicts = all_reqs.join(status, "request_id", "left").join(
        bad_qty.withColumn("_bad", F.lit(True)), "request_id", "left").select(
        "request_id",
        F.when(F.coalesce(F.col("status"), F.lit("accepted")) == "accepted", "accepted")
        .otherwise("rejected").alias("status"),
        F.when(F.col("_bad"), "quantity").when(F.col("status") == "rejected", "shortage").alias("reason"))
    return taken, verdicts


def lots_after_allocation(stock_lots: DataFrame, allocations: DataFrame) -> DataFrame:
    """stock_lots snapshot with allocated quantities added to ``reserved``."""
    per_lot = allocations.groupBy("lot_id").agg(F.sum("taken").alias("_take"))
    j = stock_lots.join(per_lot, "lot_id", "left")
    return j.withColumn("reserved", F.when(F.col("_take").isNotNull(),
                                           (F.coalesce(F.col("reserved"), F.lit(0)) + F.col("_take")).cast(QTY))
                        .otherwise(F.col("reserved"))).select(*stock_lots.columns)


def held_stock(voucher_lines: DataFrame, stock_lots: DataFrame, vouchers: DataFrame) -> DataFrame:
    """``(voucher_id, lot_id, held)``: what the stored versions of ``vouchers`` would give back to usable lots.

    A lot whose counters are overdrawn first makes up for its shortfall, voucher by voucher.
    """
    issued = with_location(voucher_lines.where(live() & (F.col("movement") == "xbb"))).join(vouchers, "voucher_id", "left_semi")
    per_key = issued.groupBy("voucher_id", *LOT_KEY).agg(F.sum("quantity").cast(SUM_QTY).alias("qty"))
    lots = with_location(stock_lots.where(live() & not_banned())).withColumn("free", free_qty()) \
        .groupBy(*LOT_KEY).agg(F.min(F.struct("lot_id", "free")).alias("lot"))
    in_order = Window.partitionBy("lot_id").orderBy("voucher_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_key.join(lots, LOT_KEY).select("voucher_id", "lot.lot_id", "qty", F.greatest(-F.col("lot.free"), F.lit(0)).alias("short"))
    total = F.sum("qty").over(in_order)
    left = lambda sum_: F.greatest(sum_ - F.col("short"), F.lit(0))
    return held.withColumn("total", total).select(
        "voucher_id", "lot_id", (left(F.col("total")) - left(F.col("total") - F.col("qty"))).cast(SUM_QTY).alias("held"))


def settle_versions(versions: DataFrame, chunk_width: int = CHUNK_WIDTH) -> DataFrame:
    """``(request_id, status)``: the requests that a serial pass in ``seq`` order would accept.

    ``versions`` has a row per request and pool that any version of its voucher
    touches: ``qty`` asked for, ``held`` by the stored version, and ``free`` in the pool
    now.  An accepted request gives back what the version before it holds.

    As long as a request is undecided, its voucher may hold either version.  So
    each round sums the most and the least that all vouchers may hold in a pool,
    accepts requests that fit with the most and rejects those that don't with the
    least.  The earliest undecided request is always settled.
    """
    versions = versions.checkpoint(eager=True)
    status = versions.select("request_id").distinct().withColumn("status", F.lit("undecided")).checkpoint(eager=True)
    order = [F.col("seq"), F.col("request_id")]
    of_voucher = Window.partitionBy("voucher_id", "pool").orderBy(*order)
    so_far = of_voucher.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    since_accepted = Window.partitionBy("voucher_id", "pool", "since").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    while not status.where("status = 'undecided'").isEmpty():
        state = versions.join(status, "request_id").withColumn("since", F.count(F.when(F.col("status") == "accepted", 1)).over(so_far))
        possible, stored = F.when(F.col("status") != "rejected", F.col("qty")), F.when(F.col("since") == 0, F.col("held"))
        for name, pick, over in (("most", F.greatest, F.max), ("least", F.least, F.min)):
            state = state.withColumn(name, pick(over(possible).over(since_accepted), stored))
            state = state.withColumn(f"{name}_before", F.coalesce(F.lag(name).over(of_voucher), "held"))
        steps = {f"{name}_sum": F.col(name) - F.col(f"{name}_before") for name in ("most", "least")}
        state = running_sums(state, steps, ["pool"], order, F.floor(F.col("seq") / chunk_width), include_current=False)
        fits = lambda name: (F.col("qty") == 0) | (F.col("qty") + F.col(f"{name}_sum") - F.col(f"{name}_before") <= F.col("free"))
        found = state.groupBy("request_id").agg(F.min(fits("most")).alias("surely"), F.min(fits("least")).alias("perhaps"))
        status = status.join(found, "request_id").select("request_id", F.when(F.col("status") != "undecided", F.col("status")).when(
            F.col("surely"), "accepted").when(~F.col("perhaps"), "rejected").otherwise("undecided").alias("status")).checkpoint(eager=True)
    return status


def allocate_versions(reqs: DataFrame, stock_lots: DataFrame, voucher_lines: DataFrame, chunk_width: int = CHUNK_WIDTH,
                      fill: bool = True) -> tuple[DataFrame | None, DataFrame, DataFrame]:
    """Allocate prescriptions to lots where an accepted request replaces its voucher's earlier version.

    Requests are accepted all or nothing in arrival order.  An accepted one first
    gives back the stock of the version before it, stored or received in the same
    batch; a rejected one leaves that version as it is.  Lots are handed out once,
    to the versions that remain at the end, in arrival order.

    Returns ``(allocations, verdicts, released)``: allocations as in ``allocate_lots``;
    verdicts with ``replaced_by``, the later request whose version took a request's
    place; and the quantity that each lot gets back from stored versions.
    """
    ensure_checkpoint_dir_for(reqs.sparkSession)
    reqs = reqs.where(F.col("kind") == "prescription")
    # A request without a voucher number replaces nothing.
    number = F.coalesce(code("PresCode"), F.concat(F.lit("request "), F.col("request_id").cast("string")))
    requests = reqs.select("request_id", "seq", number.alias("voucher_id"))
    lines = prescription_lines(reqs).select("request_id", "seq", "line_no", *POOL, "quantity").checkpoint(eager=True)
    bad = lines.where(F.col("quantity").isNull()).select("request_id").distinct().withColumn("bad", F.lit(True))
    pool = F.to_json(F.struct(*POOL), {"ignoreNullFields": "false"}).alias("pool")
    positive = lines.where(F.col("quantity") > 0).withColumnRenamed("quantity", "qty")
    held = held_stock(voucher_lines, stock_lots, requests).checkpoint(eager=True)
    usable = with_location(stock_lots.where(live() & not_banned())).withColumn("free", F.greatest(free_qty(), F.lit(0)))

    zero = F.lit(0).cast(SUM_QTY)
    judged = requests.join(bad, "request_id", "left_anti")
    asked = positive.groupBy("request_id", pool).agg(F.sum("qty").cast(SUM_QTY).alias("qty"))
    stored = held.join(usable.select("lot_id", pool), "lot_id").groupBy("voucher_id", "pool").agg(F.sum("held").cast(SUM_QTY).alias("held"))
    touched = asked.join(judged, "request_id").select("voucher_id", "pool").union(stored.select("voucher_id", "pool")).distinct()
    supply = usable.groupBy(pool).agg(F.sum("free").cast(SUM_QTY).alias("free"))
    versions = judged.join(touched, "voucher_id").join(asked, ["request_id", "pool"], "left").join(stored, ["voucher_id", "pool"], "left") \
        .join(supply, "pool", "left").select("request_id", "seq", "voucher_id", "pool", *(F.coalesce(name, zero).alias(name) for name in ("qty", "held", "free")))
    status = settle_versions(versions, chunk_width)

    verdicts = requests.join(bad, "request_id", "left").join(status, "request_id", "left").withColumn(
        "status", F.when(F.col("bad") | (F.col("status") == "rejected"), "rejected").otherwise("accepted"))
    last = verdicts.where("status = 'accepted'").groupBy("voucher_id").agg(F.max(F.struct("seq", "request_id")).alias("last"))
    verdicts = verdicts.join(last, "voucher_id", "left").select(
        "request_id", "voucher_id", "status", F.when(F.col("bad"), "quantity").when(F.col("status") == "rejected", "shortage").alias("reason"),
        F.when((F.col("status") == "accepted") & (F.col("last.request_id") != F.col("request_id")), F.col("last.request_id")).alias("replaced_by")).checkpoint(eager=True)
    released = held.join(last, "voucher_id", "left_semi").groupBy("lot_id").agg(F.sum("held").cast(QTY).alias("released"))
    if not fill:
        return None, verdicts, released
    lots = usable.join(released, "lot_id", "left").withColumn("free", (F.col("free") + F.coalesce("released", zero)).cast(QTY)).where("free > 0")
    remaining = verdicts.where("status = 'accepted' and replaced_by is null")
    return fill_lots(positive.join(remaining, "request_id", "left_semi"), lots, chunk_width), verdicts, released


def lots_after_versions(stock_lots: DataFrame, allocations: DataFrame, released: DataFrame) -> DataFrame:
    """stock_lots after replaced versions gave back their stock and the new ones took theirs.

    Stores reserve it until it is dispensed; cabinets issue it at once.
    """
    taken = allocations.groupBy("lot_id").agg(F.sum("taken").alias("_taken"))
    j = stock_lots.join(taken, "lot_id", "left").join(released, "lot_id", "left")
    change = F.coalesce("_taken", F.lit(0)) - F.coalesce("released", F.lit(0))
    moved = lambda name, by: F.when(change != 0, (F.coalesce(name, F.lit(0)) + by).cast(QTY)).otherwise(F.col(name))
    cabinet = F.col("cabinet_id").isNotNull()
    return j.withColumns({
        "reserved": F.when(cabinet, F.col("reserved")).otherwise(moved("reserved", change)),
        "on_hand": F.when(cabinet, moved("on_hand", -change)).otherwise(F.col("on_hand")),
        "issued": F.when(cabinet, moved("issued", change)).otherwise(F.col("issued"))}).select(*stock_lots.columns)


# ---------------------------------------------------------------------------
# Returns, reductions, sheet voids and keyed deletes
# ---------------------------------------------------------------------------

# Movements of return lines: from a store, of a surgery voucher, to a cabinet.
RETURNS = ("nkt", "tto", "ttt")


def return_requests(reqs: DataFrame) -> DataFrame:
    """Return-drug requests: voucher, drug, optional cabinet and quantity."""
    from wardflow.functions.columns import to_qty
    from wardflow.sources.requests import body_field

    return reqs.where(F.col("kind") == "return-drug").select(
        "request_id", "seq", "patient_id", "record_id", code("PresCode").alias("voucher_id"),
        code("PresDtlCode").alias("drug_id"), code("Matutruc").alias("cabinet_id"),
        to_qty(body_field("CancelDispenseQty")).alias("qty"))


def _issue_lines(voucher_lines: DataFrame) -> DataFrame:
    return voucher_lines.where(live() & (F.col("movement") == "xbb"))


def _capped_in_order(df: DataFrame, cap: str, key: list[str]) -> DataFrame:
    """Quantity each request gets when requests draw on ``cap`` in arrival order.

    With running requested totals R, request i gets min(R_i, cap) - min(R_{i-1}, cap).
    """
    w = Window.partitionBy(*key).orderBy("seq", "request_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = F.sum("qty").over(w).cast(SUM_QTY)
    df = df.withColumn("_run", run).withColumn("_prev", (F.col("_run") - F.col("qty")).cast(SUM_QTY))
    got = F.least(F.col("_run"), F.col(cap)) - F.least(F.col("_prev"), F.col(cap))
    return df.withColumn("granted", F.greatest(got, F.lit(0)).cast(QTY)).drop("_run", "_prev")


def return_voucher_id(request_id: Column) -> Column:
    """A deterministic return-voucher number from the request id (a retried task gets the same one)."""
    return F.concat(F.lit("TR"), F.lpad(F.abs(F.xxhash64(request_id)).cast("string"), 19, "0"))


def returnable_lines(voucher_lines: DataFrame) -> DataFrame:
    """Issue lines with the quantity that may still come back to each (``room``).

    Stored returns are taken off the issue lines of their own lot first, in line order.
    What doesn't fit there comes off the voucher's other lines of the drug.
    """
    key = ["voucher_id", "drug_id"]
    stored = voucher_lines.where(live() & F.col("movement").isin(*RETURNS)).groupBy(
        F.col("source_voucher_id").alias("voucher_id"), "drug_id", "lot_no").agg(F.sum("quantity").cast(SUM_QTY).alias("of_lot"))
    of_drug = stored.groupBy(*key).agg(F.sum("of_lot").cast(SUM_QTY).alias("of_drug"))
    lines = _issue_lines(voucher_lines).join(stored, [*key, "lot_no"], "left").join(of_drug, key, "left")
    zero = F.lit(0).cast(SUM_QTY)

    def taken(room: Column, returned: Column, group: list[str]) -> Column:
        before = Window.partitionBy(*group).orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
        left = returned - F.coalesce(F.sum(room).over(before), zero)
        return F.greatest(F.least(room, left), zero).cast(SUM_QTY)

    lines = lines.withColumn("own", taken(F.col("quantity"), F.coalesce("of_lot", zero), [*key, "lot_no"]))
    rest = F.coalesce("of_drug", zero) - F.sum("own").over(Window.partitionBy(*key))
    lines = lines.withColumn("rest", rest.cast(SUM_QTY)).withColumn("room", (F.col("quantity") - F.col("own")).cast(SUM_QTY))
    lines = lines.withColumn("other", taken(F.col("room"), F.col("rest"), key))
    return lines.withColumn("room", (F.col("room") - F.col("other")).cast(SUM_QTY)).drop("of_lot", "of_drug", "own", "rest", "other")


def return_drugs(reqs: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """Return lines for cabinet returns and returns of dispensed store issues.

    Each voucher and drug may get back at most what was issued minus what
    earlier returns took, granted in arrival order.  A granted quantity is
    spread over the issue's lines in line order, each taking back no more than
    stored returns left of it, so every return line names the lot it goes
    back to.  Cabinet returns are 'ttt', surgery-voucher
    returns 'tto', other store returns 'nkt'; amounts are at cost, rounded
    to whole units.  Undispensed store vouchers are reduced instead
    (``reduce_prescriptions``); a request for a voucher that isn't stored is an
    error here ('no_issue').
    """
    r = return_requests(reqs)
    # Few vouchers are named in requests; the lines of the others needn't be sorted.
    named = r.select("voucher_id").distinct()
    issued = _issue_lines(voucher_lines).join(named, "voucher_id", "left_semi")
    returned = voucher_lines.where(F.col("movement").isin(*RETURNS)).join(named.withColumnRenamed("voucher_id", "source_voucher_id"), "source_voucher_id", "left_semi")
    # Read several times below.
    ensure_checkpoint_dir_for(reqs.sparkSession)
    issues = returnable_lines(issued.unionByName(returned)).checkpoint(eager=True)
    in_store = F.col("cabinet_id").isNull()
    head = issues.groupBy("voucher_id").agg(
        F.max(in_store & ~F.col("dispensed").eqNullSafe(1)).alias("reducible"),
        F.max(in_store & F.col("dispensed").eqNullSafe(1)).alias("dispensed"),
        F.max(F.col("tag") == "TMO").alias("surgery"))
    r = r.join(head, "voucher_id", "left")
    reduced = F.coalesce(in_store & F.col("reducible") & ~F.col("dispensed"), F.lit(False))
    r = r.where(~reduced)
    cap = issues.groupBy("voucher_id", "drug_id").agg(F.sum("room").cast(SUM_QTY).alias("cap"))
    r = r.join(cap, ["voucher_id", "drug_id"], "left")
    bad = F.col("qty").isNull() | (F.col("qty") <= 0)
    ok = r.where(~bad & F.col("cap").isNotNull())
    ok = _capped_in_order(ok, "cap", ["voucher_id", "drug_id"])
    parts = overlap(ok.where(F.col("granted") > 0), issues.where("room > 0").select("voucher_id", "drug_id", "line_id", "line_no", "room"),
                    ["voucher_id", "drug_id"], [F.col("seq"), F.col("request_id")],
                    [F.col("line_no"), F.col("line_id")], "granted", "room", ["request_id"], ["line_id"])
    src = issues.select("line_id", "line_no", "lot_no", "expiry", "store_id", F.col("cabinet_id").alias("src_cabinet"),
                        "cost", "insured_price", "period_year", "period_month")
    lines = parts.join(src, "line_id").join(ok.select("request_id", "cabinet_id", "surgery"), "request_id")
    movement = F.when(F.coalesce("cabinet_id", "src_cabinet").isNotNull(), "ttt").when(F.col("surgery"), "tto").otherwise("nkt")
    out_lines = lines.select(
        "request_id", return_voucher_id(F.col("request_id")).alias("return_voucher_id"),
        F.col("voucher_id").alias("source_voucher_id"), F.col("line_id").alias("source_line_id"), "drug_id",
        "lot_no", "expiry", movement.alias("movement"), F.col("amount").cast(QTY).alias("quantity"),
        F.round(F.col("amount") * F.col("cost"), 0).cast("decimal(18,4)").alias("amount"),
        F.round(F.col("amount") * F.col("insured_price"), 0).cast("decimal(18,4)").alias("insured_amount"))
    reason = (F.when(bad, "quantity").when(F.col("cap").isNull(), "no_issue"))
    verdicts = r.select("request_id", "seq", reason.alias("reason")).join(
        ok.select("request_id", "granted"), "request_id", "left")
    verdicts = verdicts.select(
        "request_id", F.when(F.col("reason").isNull() & (F.col("granted") > 0), "success").otherwise("error")
        .alias("status"), F.coalesce("reason", F.when(F.col("granted") <= 0, "nothing_left")).alias("reason"),
        "granted")
    return verdicts.join(out_lines, "request_id", "left")


def reduce_prescriptions(reqs: DataFrame, voucher_lines: DataFrame) -> DataFrame:
    """Reductions of undispensed store vouchers by returned quantities.

    A paid voucher is refused.  Otherwise each request's quantity (granted
    in arrival order, at most what is left) is taken off the drug's lines in
    line order: a line taken in full is deleted, a partly taken line keeps
    the rest and is repriced at cost.  ``header_action`` is 'delete' when
    the voucher is left with no line, else 'reduce'.
    """
    r = return_requests(reqs).where(F.col("cabinet_id").isNull())
    # Few vouchers are named in requests; the lines of the others needn't be sorted.  Read several times below.
    ensure_checkpoint_dir_for(reqs.sparkSession)
    r = r.checkpoint(eager=True)
    lines = _issue_lines(voucher_lines).where(F.col("cabinet_id").isNull()).select(
        "voucher_id", "drug_id", "line_id", "line_no", "quantity", "cost", "dispensed", "paid") \
        .join(r.select("voucher_id").distinct(), "voucher_id", "left_semi").checkpoint(eager=True)
    head = lines.groupBy("voucher_id").agg(F.max(F.col("dispensed").eqNullSafe(1)).alias("dispensed"),
                                           F.max(F.col("paid").eqNullSafe(1)).alias("paid"),
                                           F.sum("quantity").cast(SUM_QTY).alias("voucher_qty"))
    r = r.join(head, "voucher_id").where(~F.col("dispensed"))
    drug_total = lines.groupBy("voucher_id", "drug_id").agg(F.sum("quantity").cast(SUM_QTY).alias("cap"))
    r = r.join(drug_total, ["voucher_id", "drug_id"], "left")
    bad = F.col("qty").isNull() | (F.col("qty") <= 0) | F.col("cap").isNull()
    ok = _capped_in_order(r.where(~bad & ~F.col("paid")), "cap", ["voucher_id", "drug_id"])
    parts = overlap(ok.where(F.col("granted") > 0), lines.select("voucher_id", "drug_id", "line_id", "line_no", "quantity"),
                    ["voucher_id", "drug_id"], [F.col("seq"), F.col("request_id")],
                    [F.col("line_no"), F.col("line_id")], "granted", "quantity", ["request_id"], ["line_id"])
    per_line = parts.groupBy("line_id").agg(F.sum("amount").cast(SUM_QTY).alias("taken"))
    after = lines.join(per_line, "line_id", "left").withColumn(
        "new_quantity", (F.col("quantity") - F.coalesce("taken", F.lit(0))).cast(QTY))
    left = after.groupBy("voucher_id").agg(F.sum("new_quantity").alias("left_qty"))
    changed = after.where(F.col("taken").isNotNull()).join(left, "voucher_id").select(
        "voucher_id", "line_id", "drug_id", F.col("quantity").alias("old_quantity"), "new_quantity",
        F.when(F.col("new_quantity") <= 0, "delete").otherwise("reduce").alias("action"),
        F.round(F.col("new_quantity") * F.col("cost"), 0).cast("decimal(18,4)").alias("new_amount"),
        F.when(F.col("left_qty") <= 0, "delete").otherwise("reduce").alias("header_action"))
    status = F.when(bad, "error").when(F.col("paid"), "refused").when(F.col("granted") > 0, "success") \
        .otherwise("error")
    verdicts = r.join(ok.select("request_id", "granted"), "request_id", "left") \
        .select("request_id", "voucher_id", "drug_id", status.alias("status"), "granted")
    touched = parts.select("request_id", "line_id").join(changed, "line_id")
    return verdicts.join(touched.drop("voucher_id", "drug_id"), "request_id", "left")


SHEET_KEY = ["sheet_id", "patient_id", "record_id"]


def void_treatment_sheets(reqs: DataFrame, stays: DataFrame, treatments: DataFrame, voucher_lines: DataFrame,
                          service_orders: DataFrame) -> DataFrame:
    """Verdict per void-sheet request and what a success removes.

    Refused without an active stay ('stay') or the stay's sheet ('sheet'), and
    ('locked') when any live voucher line of the sheet is dispensed
    or paid, or any live service line is performed or paid.  Lines belong to a
    sheet when they name it and its stay.  A success removes the sheet with its lines
    (``ledger.sheets_voided``); a later request for the same sheet finds none.
    """
    r = reqs.where(F.col("kind") == "void-sheet").select("request_id", "seq", *SHEET_KEY)
    patient = F.upper(F.trim("patient_id")).alias("patient_id")
    active = stays.where(live() & (F.coalesce("discharged", F.lit(0)) == 0)).select(patient, "record_id").distinct().withColumn("_stay", F.lit(True))
    sheets = treatments.select("sheet_id", patient, "record_id").distinct().withColumn("_sheet", F.lit(True))
    named = r.select("sheet_id").distinct()

    def of_sheets(lines: DataFrame):
        return lines.where(live()).join(named, "sheet_id", "left_semi").withColumn("patient_id", patient).groupBy(*SHEET_KEY)

    v = of_sheets(voucher_lines).agg(F.max((F.col("dispensed") == 1) | (F.col("paid") == 1)).alias("v_locked"),
                                     F.countDistinct("voucher_id").alias("vouchers"), F.count(F.lit(1)).alias("voucher_lines"))
    o = of_sheets(service_orders).agg(F.max((F.col("execution_state") == 1) | (F.col("paid") == 1)).alias("o_locked"),
                                      F.count(F.lit(1)).alias("order_lines"))
    j = r.join(active, ["patient_id", "record_id"], "left").join(sheets, SHEET_KEY, "left").join(v, SHEET_KEY, "left").join(o, SHEET_KEY, "left")
    reason = (F.when(F.col("_stay").isNull(), "stay").when(F.col("_sheet").isNull(), "sheet")
              .when(F.coalesce("v_locked", F.lit(False)) | F.coalesce("o_locked", F.lit(False)), "locked"))
    j = j.withColumn("reason", reason)
    first = j.where(F.col("reason").isNull()).groupBy("sheet_id").agg(F.min(F.struct("seq", "request_id")).alias("_first"))
    j = j.join(first, "sheet_id", "left").withColumn("reason", F.when(
        F.col("reason").isNull() & (F.col("request_id") != F.col("_first.request_id")), "sheet").otherwise(F.col("reason")))
    ok = F.col("reason").isNull()
    return j.select("request_id", "sheet_id", F.when(ok, "success").otherwise("error").alias("status"), "reason",
                    *[F.when(ok, F.coalesce(F.col(c), F.lit(0))).otherwise(0).cast("int").alias(c)
                      for c in ("vouchers", "voucher_lines", "order_lines")])


def delete_by_keys(voucher_keys: DataFrame, order_keys: DataFrame, voucher_lines: DataFrame,
                   service_orders: DataFrame, hard: bool = False) -> DataFrame:
    """Unguarded deletes by key: every line of the given vouchers, and all order lines that match a row of ``order_keys``.

    ``order_keys`` may name any columns of the order lines; patients match in any case.
    Returns one row per affected line: table, line id, whether it was live
    before, and the action ('soft' sets ``deleted`` 1; 'hard' removes order
    lines).  No check of payment or dispensing is made.
    """
    vl = voucher_lines.join(voucher_keys.select("voucher_id").distinct(), "voucher_id", "left_semi").select(
        F.lit("voucher_lines").alias("table_name"), "line_id", F.col("voucher_id").alias("key"),
        live().alias("was_live"), F.lit("soft").alias("action"))
    ol = service_orders.withColumn("patient_id", F.upper("patient_id")).join(order_keys.distinct(), order_keys.columns, "left_semi").select(
        F.lit("service_orders").alias("table_name"), "line_id", F.concat_ws("/", "order_id", "service_id").alias("key"),
        live().alias("was_live"), F.lit("hard" if hard else "soft").alias("action"))
    return vl.unionByName(ol)
