"""Delivery of the change log, with transports that refuse, fail or lack a patient."""

import json
import os
from collections import namedtuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wardflow.operators import changes, delivery
from wardflow.sources.tables import Tables
from wardflow.streaming import delivery as stream

Message = namedtuple("Message", "change_id step_no queue patient_id method path body admission save_body")
ACCEPTED = json.dumps({"ErrorCode": 0})


def test_a_missing_patient_is_admitted_and_the_message_sent_once_more():
    known, calls = set(), []

    def send(method, path, body, key):
        calls.append((method, path, body, key))
        if path == delivery.ADMISSION:
            known.add("P")
        return ACCEPTED if known else delivery.MISSING_PATIENT[0]

    order = Message(7, 1, "direct", "P", "POST", delivery.OUTPATIENT_ORDER, "order", "admission", "save")
    replies = delivery.converse(order, send)
    assert calls == [("POST", delivery.OUTPATIENT_ORDER, "order", "7:1:send"), ("POST", delivery.ADMISSION, "admission", "7:1:admission"),
                     ("POST", delivery.OUTPATIENT_ORDER, "order", "7:1:resend"), ("POST", delivery.SAVE_OUTPATIENT_ORDER, "save", "7:1:save")]
    assert [(reply[2], reply[5]) for reply in replies] == [("send", None), ("admission", True), ("resend", True), ("save", True)]


@pytest.mark.parametrize("reply, stored", [("<html>down", "ERROR:HTML"), ('{"ErrorCode": 5}', '{"ErrorCode": 5}'), (None, None)])
def test_other_failures_have_no_follow_up(reply, stored):
    replies = delivery.converse(Message(1, 1, "direct", "P", None, "x", None, "admission", "save"), lambda *_: reply)
    assert [row[2:] for row in replies] == [("send", "x", "1:1:send", False, stored)]


def test_a_failure_holds_back_the_rest_of_the_patients_queue(spark):
    rows = [Message(i, 1, queue, patient, "POST", "x", None, None, None) for i, (queue, patient) in
            enumerate([("serial", "P"), ("serial", "P"), ("serial", "Q"), ("direct", "P"), ("serial", "P")])]
    schema = "change_id long, step_no int, queue string, patient_id string, method string, path string, body string, admission string, save_body string, created_at timestamp"
    messages = spark.createDataFrame([(*row, None) for row in rows], schema)
    refuse_second = lambda method, path, body, key: "no" if key.startswith("1:") else ACCEPTED
    got = {row.change_id: (row.call, row.ok) for row in delivery.deliver(delivery.deliver_in_order(messages), refuse_second).collect()}
    assert got == {0: ("send", True), 1: ("send", False), 2: ("send", True), 3: ("send", True), 4: ("held", None)}


def expected(log, stays):
    """What becomes of each undelivered change when every message is accepted, rule by rule."""
    ids = lambda df: {row.change_id for row in df.select("change_id").collect()}
    kept = ids(changes.capture_changes(log)) & ids(changes.suppress_echoes(log)) & ids(changes.route_events(log).where("route <> 'drop'"))
    fanned = {row.change_id: row["count"] for row in changes.fan_out_patient(log, stays).groupBy("change_id").count().collect()}
    return {row.change_id: ("delivered", fanned.get(row.change_id, 0) if row.table_name == "patients" else 1) if row.change_id in kept else ("dropped", 0)
            for row in log.where(~F.coalesce("processed", F.lit(False))).collect()}


def test_no_change_is_lost_over_failures_and_restarts(spark, tmp_path, small_dir, monkeypatch):
    source, folder = tmp_path / "tables", str(tmp_path / "job")
    (source / "change_log.parquet").mkdir(parents=True)
    for name in os.listdir(small_dir):
        if name != "change_log.parquet":
            os.symlink(os.path.join(small_dir, name), source / name)
    log = pq.read_table(os.path.join(small_dir, "change_log.parquet"))
    for i, part in enumerate((log.slice(0, 60), log.slice(60))):
        pq.write_table(part, source / "change_log.parquet" / f"{i}.parquet")
    tables = Tables(spark, str(source))
    want = expected(tables.change_log, tables.stays)

    def refuse(method, path, body, key):
        return ACCEPTED if int(key.split(":")[0]) % 2 else "refused"

    # The first run stops in its second batch, before anything of it is recorded.
    left_waiting = stream.left_waiting
    monkeypatch.setattr(stream, "left_waiting", lambda spark, folder, before: left_waiting(spark, folder, before) if before < "000000001" else 1 / 0)
    with pytest.raises(Exception):
        stream.run_delivery(spark, str(source), folder, refuse, max_files=1)
    monkeypatch.setattr(stream, "left_waiting", left_waiting)
    stream.run_delivery(spark, str(source), folder, refuse, max_files=1)
    got = {row.change_id: row for row in stream.outcomes(spark, folder).collect()}
    assert got.keys() == want.keys()
    refused = {i for i, (outcome, messages) in want.items() if messages and i % 2 == 0}
    assert refused <= {i for i, row in got.items() if row.outcome == "waiting"}
    assert all(row.failures >= 0 and (row.failures == 0 or i in refused) for i, row in got.items())
    failures = {i: row.failures for i, row in got.items()}

    stream.retry_waiting(spark, str(source), folder)
    done = stream.outcomes(spark, folder)
    assert {row.change_id: (row.outcome, row.messages) for row in done.collect()} == want and done.count() == len(want)
    before = {row.change_id: row for row in tables.change_log.collect()}
    for row in stream.updated_log(tables.change_log, done).collect():
        assert row.processed
        assert (row.retry_count or 0) == (before[row.change_id].retry_count or 0) + failures.get(row.change_id, 0)
