"""Splitting one ordered quantity stream over another: interval overlap without pairs.

Within a group, demand items are laid end to end (in their order) as
intervals [d0, d1) and supply items likewise as [s0, s1).  The union of both
interval starts cuts the group into segments that each lie inside exactly
one demand item and one supply item, found by carrying the last start of
each kind forward in one ordered pass.  The result has at most
demands + supplies rows per group, where a join on overlap would build every
pair first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from wardflow.session import ensure_checkpoint_dir_for

SUM = "decimal(24,3)"


def running_total(qty: Column, group: list[str], order: list[Column]) -> Column:
    w = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(qty).over(w).cast(SUM)


# Width, in arrival numbers, of the slices a running sum is cut into (see ``running_sums``).
CHUNK_WIDTH = 1 << 16


def running_sums(df: DataFrame, values: dict[str, Column], group: list[str], order: list[Column],
                 chunk: Column, include_current: bool = True) -> DataFrame:
    """Adds running sums of ``values`` per ``group`` in ``order``, without one task per group.

    ``chunk`` must never decrease along ``order`` within a group (e.g. the
    arrival number divided by a fixed width).  Sums are taken per (group,
    chunk) first, the chunk totals are summed in chunk order (one row per
    chunk), and each row adds its chunk's offset to the sum within its
    chunk.  Every window therefore spans one chunk or one group's chunk
    totals, so a group holding a third of all rows is still spread over
    many tasks.  A NULL value counts as 0.
    """
    df = df.withColumn("_chunk", chunk)
    per_chunk = df.groupBy(*group, "_chunk").agg(
        *[F.coalesce(F.sum(v), F.lit(0)).cast(SUM).alias(f"_ct_{name}") for name, v in values.items()])
    before = Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(*group, "_chunk", *[
        F.coalesce(F.sum(f"_ct_{name}").over(before), F.lit(0)).cast(SUM).alias(f"_off_{name}")
        for name in values])
    within = Window.partitionBy(*group, "_chunk").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow if include_current else -1)
    df = df.join(offsets, [*group, "_chunk"])
    for name, v in values.items():
        df = df.withColumn(name, (F.col(f"_off_{name}") + F.coalesce(F.sum(v).over(within), F.lit(0))).cast(SUM))
    return df.drop("_chunk", *[f"_off_{name}" for name in values])


def overlap(demand: DataFrame, supply: DataFrame, group: list[str], demand_order: list[Column],
            supply_order: list[Column], demand_qty: str, supply_qty: str, demand_id: list[str],
            supply_id: list[str], cap_by_supply: bool = False, demand_chunk: Column | None = None) -> DataFrame:
    """(group, demand ids, supply ids, amount) for every overlapping demand and supply item.

    Demand is assumed to fit in supply; with ``cap_by_supply`` the part of
    the demand beyond the total supply is dropped instead.  ``demand_chunk``
    (non-decreasing along ``demand_order``) lets the demand positions be
    summed in slices (``running_sums``) rather than one window per group.
    """
    if demand_chunk is not None:
        return _overlap_in_slices(demand, supply, group, demand_order, supply_order, demand_qty, supply_qty,
                                  demand_id, supply_id, demand_chunk)
    d = demand.withColumn("_d1", running_total(F.col(demand_qty), group, demand_order)) \
        .withColumn("_d0", (F.col("_d1") - F.col(demand_qty)).cast(SUM))
    s = supply.withColumn("_s1", running_total(F.col(supply_qty), group, supply_order)) \
        .withColumn("_s0", (F.col("_s1") - F.col(supply_qty)).cast(SUM))
    totals = d.groupBy(*group).agg(F.max("_d1").alias("_end"))
    if cap_by_supply:
        totals = totals.join(s.groupBy(*group).agg(F.max("_s1").alias("_supply")), group, "left") \
            .withColumn("_end", F.least("_end", F.coalesce("_supply", F.lit(0)))).drop("_supply")
    dem_ev = d.select(*group, F.col("_d0").alias("_pos"), F.lit(1).alias("_ev"),
                      F.struct(*demand_id).alias("_dem"))
    sup_ev = s.join(totals, group, "left_semi").select(*group, F.col("_s0").alias("_pos"), F.lit(0).alias("_ev"),
                                                       F.struct(*supply_id).alias("_sup"))
    ev = dem_ev.unionByName(sup_ev, allowMissingColumns=True).join(totals, group)
    order = [F.col("_pos"), F.col("_ev"), F.col("_sup"), F.col("_dem")]
    w = Window.partitionBy(*group).orderBy(*order)
    carried = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = ev.select(*group, "_pos", "_end",
                    F.last("_dem", ignorenulls=True).over(carried).alias("_dem"),
                    F.last("_sup", ignorenulls=True).over(carried).alias("_sup"),
                    F.lead("_pos").over(w).alias("_next"))
    stop = F.least(F.coalesce(F.col("_next"), F.col("_end")), F.col("_end"))
    seg = seg.withColumn("_len", (stop - F.col("_pos")).cast(SUM)) \
        .where((F.col("_len") > 0) & F.col("_dem").isNotNull() & F.col("_sup").isNotNull())
    out = seg.groupBy(*group, "_dem", "_sup").agg(F.sum("_len").cast(SUM).alias("amount"))
    return out.select(*group, *[F.col(f"_dem.{c}").alias(c) for c in demand_id],
                      *[F.col(f"_sup.{c}").alias(c) for c in supply_id], "amount")


def _overlap_in_slices(demand: DataFrame, supply: DataFrame, group: list[str], demand_order: list[Column],
                       supply_order: list[Column], demand_qty: str, supply_qty: str, demand_id: list[str],
                       supply_id: list[str], demand_chunk: Column) -> DataFrame:
    """``overlap`` with the demand cut into slices, so no window spans a whole group.

    Each slice of demand covers a contiguous stretch of positions.  The
    supply items crossing a slice are found by running ``overlap`` itself on
    one row per slice (slices are few next to demand items), and the
    segment pass then runs per (group, slice) on that slice's demand and the
    supply items crossing it, their starts clipped to the slice's start.
    The positioned demand is checkpointed to the session's checkpoint folder,
    since the slice table and the segment pass both read it.
    """
    d = running_sums(demand, {"_d1": F.col(demand_qty)}, group, demand_order, demand_chunk) \
        .withColumn("_d0", (F.col("_d1") - F.col(demand_qty)).cast(SUM)) \
        .withColumn("_slice", demand_chunk)
    d = d.where(F.col(demand_qty) > 0)
    ensure_checkpoint_dir_for(demand.sparkSession)
    d = d.checkpoint(eager=True)
    slices = d.groupBy(*group, "_slice").agg(F.min("_d0").alias("_lo"), F.max("_d1").alias("_hi"),
                                              F.sum(demand_qty).cast(SUM).alias("_len"))
    s = supply.withColumn("_s1", running_total(F.col(supply_qty), group, supply_order)) \
        .withColumn("_s0", (F.col("_s1") - F.col(supply_qty)).cast(SUM))
    crossing = overlap(slices, s, group, [F.col("_slice")], supply_order, "_len", supply_qty, ["_slice"],
                       supply_id).select(*group, "_slice", *supply_id)
    sup = s.join(crossing, [*group, *supply_id]).join(slices, [*group, "_slice"]) \
        .select(*group, "_slice", F.greatest("_s0", "_lo").alias("_pos"), F.lit(0).alias("_ev"),
                F.struct(*supply_id).alias("_sup"))
    dem = d.select(*group, "_slice", F.col("_d0").alias("_pos"), F.lit(1).alias("_ev"),
                   F.struct(*demand_id).alias("_dem"))
    ev = dem.unionByName(sup, allowMissingColumns=True).join(slices.select(*group, "_slice", "_hi"),
                                                            [*group, "_slice"])
    order = [F.col("_pos"), F.col("_ev"), F.col("_sup"), F.col("_dem")]
    w = Window.partitionBy(*group, "_slice").orderBy(*order)
    carried = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seg = ev.select(*group, "_pos", "_hi",
                    F.last("_dem", ignorenulls=True).over(carried).alias("_dem"),
                    F.last("_sup", ignorenulls=True).over(carried).alias("_sup"),
                    F.lead("_pos").over(w).alias("_next"))
    stop = F.least(F.coalesce(F.col("_next"), F.col("_hi")), F.col("_hi"))
    seg = seg.withColumn("_len", (stop - F.col("_pos")).cast(SUM)) \
        .where((F.col("_len") > 0) & F.col("_dem").isNotNull() & F.col("_sup").isNotNull())
    out = seg.groupBy(*group, "_dem", "_sup").agg(F.sum("_len").cast(SUM).alias("amount"))
    return out.select(*group, *[F.col(f"_dem.{c}").alias(c) for c in demand_id],
                      *[F.col(f"_sup.{c}").alias(c) for c in supply_id], "amount")
