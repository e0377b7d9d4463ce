"""Registrations that belong to one person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow.functions.columns import blank_to_null, live
from wardflow.session import ensure_checkpoint_dir_for


def lowest_reachable(links: DataFrame) -> DataFrame:
    """``(node, lowest)``: the lowest node that chains of ``links`` (a, b) lead to, for each linked node.

    Every turn links each node's higher neighbours, and then its lower ones, to the lowest
    of them, until all links are stars around the lowest node.  Long chains shrink to
    a fraction each turn.  No neighbour lists are built.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = links.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while True:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        higher = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
        large = higher.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(low.select("a", "low"))
        links = small.where("a != b").distinct().checkpoint()
        now = links.select(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("lowest"))
        state = now


def link_patients(patients: DataFrame, stays: DataFrame) -> DataFrame:
    """Each registration with the person it belongs to: the lowest registration it is linked with.

    Registrations are linked by an equal national id or by an equal card on any live stay, directly or over others.
    """
    ensure_checkpoint_dir_for(patients.sparkSession)
    known = patients.select("patient_id").distinct()
    cards = stays.where(live()).select("patient_id", F.lit("card").alias("kind"), blank_to_null("card_no").alias("value")).join(known, "patient_id", "left_semi")
    marks = patients.select("patient_id", F.lit("national").alias("kind"), blank_to_null("national_id").alias("value")) \
        .union(cards).where("value IS NOT NULL").distinct()
    first = marks.groupBy("kind", "value").agg(F.min("patient_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = lowest_reachable(marks.join(first, ["kind", "value"]).select(F.col("patient_id").alias("a"), "b"))
    people = patients.join(found, F.col("patient_id") == F.col("node"), "left").select("patient_id", F.coalesce("lowest", "patient_id").alias("person_id"))
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("registrations")), "person_id") \
        .select("patient_id", "person_id", "registrations")
