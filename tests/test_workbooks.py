import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from wardflow.plans import outbound
from wardflow.operators.audit import audit_log
from wardflow.sources.tables import Tables


def test_every_log_row_lands_in_one_daily_workbook(spark):
    base = os.path.join(data_root(), "sf0.01")
    books = outbound.export_workbooks(spark, base)
    rows = books.select("patient_id", "day", "file_name", "log_rows", "sign_rows", "xml").collect()
    t = Tables(spark, base)
    logged = audit_log(t.change_log, t.inbox).where(F.col("patient_id").isNotNull()).count()
    assert sum(r.log_rows for r in rows) == logged
    assert len({r.file_name for r in rows}) == len(rows)
    for r in rows[:50]:
        assert r.xml.count("<Row>") == 2 + r.log_rows + r.sign_rows
        assert r.xml.startswith('<?xml version="1.0"?><Workbook') and r.xml.endswith("</Workbook>")
