"""Typed settings from the information system's name-value settings table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Setting names as stored in the information system's settings table.
SETTING_NAMES = {
    "working_period": "thanglv",                      # working period, 'MM/YYYY'
    "prescriber_overlap": "toathuoc.thoigianratoa",   # 'warn:N|minutes:N|mode:N'
    "diagnosis_limit": "ma_benh_kt.soluong",          # allowed extra diagnosis codes
    "diagnosis_limit_inpatient": "ma_benh_kt.soluong.noitru",
    "list_price_for_insured": "laygiadan",            # 1: insured lines take the list price
    "premium_price_for_others": "laygiadv",           # 1: other payers' premium lines take the premium price
    "min_perform_minutes": "ha.sophuttoithieu",
    "min_report_minutes": "ha.sophuttraketqua",
    "film_store": "ha.khophimxq",
    "look_back_days": "nt.songaylui",
}


def _int(text):
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?\d+$"), t.try_cast("int"))


def typed_settings(system: DataFrame) -> DataFrame:
    """One typed row from (name, value) text rows.

    The pivot is a single aggregation (``max(when(name == k, value))``) so
    the settings table is read once.  Look-back days: a NULL value gives 60;
    a missing row, 0 or a non-numeric value gives 90.
    """
    aggs = [F.max(F.when(F.col("name") == n, F.col("value"))).alias(k) for k, n in SETTING_NAMES.items()]
    aggs.append(F.max(F.col("name") == SETTING_NAMES["look_back_days"]).alias("_has_look_back"))
    raw = system.agg(*aggs)
    period = F.col("working_period")
    overlap = F.col("prescriber_overlap")
    look = _int(F.col("look_back_days"))
    return raw.select(
        F.split_part(period, F.lit("/"), F.lit(1)).alias("period_month"),
        F.split_part(period, F.lit("/"), F.lit(2)).alias("period_year"),
        _int(F.split_part(F.split_part(overlap, F.lit("|"), F.lit(1)), F.lit(":"), F.lit(2))).alias("overlap_warn"),
        _int(F.split_part(F.split_part(overlap, F.lit("|"), F.lit(2)), F.lit(":"), F.lit(2))).alias("overlap_minutes"),
        _int(F.split_part(F.split_part(overlap, F.lit("|"), F.lit(3)), F.lit(":"), F.lit(2))).alias("overlap_mode"),
        _int(F.col("diagnosis_limit")).alias("diagnosis_limit"),
        F.coalesce(F.col("diagnosis_limit_inpatient"), F.lit("0")).alias("diagnosis_limit_inpatient"),
        F.coalesce(_int(F.col("list_price_for_insured")), F.lit(0)).alias("laygiadan"),
        F.coalesce(_int(F.col("premium_price_for_others")), F.lit(0)).alias("laygiadv"),
        F.coalesce(_int(F.col("min_perform_minutes")), F.lit(0)).alias("min_perform_minutes"),
        F.coalesce(_int(F.col("min_report_minutes")), F.lit(0)).alias("min_report_minutes"),
        F.col("film_store"),
        F.when(F.col("_has_look_back") & F.col("look_back_days").isNull(), 60)
        .when(F.coalesce(look, F.lit(0)) == 0, 90).otherwise(look).alias("look_back_days"))
