import datetime as dt
import random

from pyspark.sql import functions as F

from wardflow.operators.delivery import deliver_in_order


def test_serial_queues_stay_whole_and_ordered(spark):
    """Built steps (made-up ids): one busy patient, serial and direct queues, multi-step changes."""
    rng = random.Random(3)
    rows = []
    for change_id in range(1, 400):
        patient = "BN0" if rng.random() < 0.4 else f"BN{rng.randrange(1, 30)}"
        queue = rng.choice(["serial", "direct"])
        at = dt.datetime(2026, 1, 1) + dt.timedelta(minutes=rng.randrange(10_000))
        for step_no in range(rng.choice([1, 1, 2, 4])):
            rows.append((change_id, patient, queue, at, step_no))
    steps = spark.createDataFrame(rows, "change_id long, patient_id string, queue string, created_at timestamp, "
                                        "step_no int")
    out = deliver_in_order(steps, partitions=6).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("pos")).collect()
    assert len(out) == len(rows)
    by_part = {}
    for r in out:
        by_part.setdefault(r.part, []).append(r)
    for part_rows in by_part.values():
        part_rows.sort(key=lambda r: r.pos)
    serial_parts = {}
    for r in out:
        if r.queue == "serial":
            serial_parts.setdefault(r.patient_id, set()).add(r.part)
    assert all(len(p) == 1 for p in serial_parts.values())
    for part_rows in by_part.values():
        for patient in {r.patient_id for r in part_rows if r.queue == "serial"}:
            seq = [(r.created_at, r.change_id, r.step_no) for r in part_rows
                   if r.queue == "serial" and r.patient_id == patient]
            assert seq == sorted(seq)
        change_parts = {}
        for r in part_rows:
            change_parts.setdefault(r.change_id, []).append(r.step_no)
        assert all(v == sorted(v) for v in change_parts.values())
    direct_busy = {r.part for r in out if r.queue == "direct" and r.patient_id == "BN0"}
    assert len(direct_busy) > 1
