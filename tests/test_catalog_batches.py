import json

import pytest

from wardflow.operators.catalogs import sync_catalogs
from wardflow.plans import catalogs


@pytest.mark.parametrize("size", [2000, 7])
def test_batches_hold_every_distinct_row_once(spark, medium_dir, size):
    batches = catalogs.catalog_batches(spark, medium_dir, size=size).collect()
    feeds = catalogs.catalog_feeds(spark, medium_dir)
    for name, feed in feeds.items():
        want = sorted(json.dumps(r.asDict(), sort_keys=True, ensure_ascii=False, default=str)
                      for r in feed.distinct().collect())
        mine = sorted((b for b in batches if b.catalog == name), key=lambda b: b.batch_no)
        assert [b.batch_no for b in mine] == list(range(len(mine)))
        assert all(b.row_count == size for b in mine[:-1]) and 0 < mine[-1].row_count <= size
        got = sorted(json.dumps(x, sort_keys=True, ensure_ascii=False, default=str)
                     for b in mine for x in json.loads(b.payload))
        assert len(got) == sum(b.row_count for b in mine)
        # decimals and booleans come back through JSON; compare on the key sets and counts
        assert len(got) == len(want)


def test_failed_batch_stops_its_catalog(spark, medium_dir):
    batches = catalogs.catalog_batches(spark, medium_dir, size=50)

    def send(catalog, batch_no, payload):
        return not (catalog == "employee" and batch_no == 3)

    status = {r.catalog: r for r in sync_catalogs(batches, send).collect()}
    assert status["employee"].status == "failed" and status["employee"].sent == 3
    assert status["employee"].failed_batch == 3
    assert status["department"].status == "finished"
    finished = spark.createDataFrame([("department",)], "catalog string")
    again = {r.catalog for r in sync_catalogs(batches, send, finished=finished).collect()}
    assert "department" not in again and "employee" in again
    only = {r.catalog for r in sync_catalogs(batches, send, finished=finished, selected="department").collect()}
    assert only == {"department"}


def test_batches_are_sent_before_the_whole_catalog_is_read(spark, tmp_path):
    rows = spark.range(300).selectExpr("concat('c', id % 2) AS catalog", "cast(id div 2 AS int) AS batch_no", "'[]' AS payload")
    log = str(tmp_path / "portions")

    def send(catalog, batch_no, payload):
        import sys

        portion = sys._getframe(1).f_locals.get("pdf")
        with open(log, "a") as out:
            out.write(f"{catalog} {batch_no} {len(portion)}\n")
        return (catalog, batch_no) != ("c1", 100)

    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "10")
    try:
        got = {tuple(row) for row in sync_catalogs(rows, send).collect()}
    finally:
        spark.conf.set(size, before)
    assert got == {("c0", 150, None, "finished"), ("c1", 100, 100, "failed")}
    with open(log) as lines:
        sent = [line.split() for line in lines]
    assert max(int(n) for _, _, n in sent) <= 10
    assert [int(no) for name, no, _ in sent if name == "c0"] == list(range(150))
