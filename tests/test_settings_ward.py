from wardflow.operators.ward import append_ward_entries, parse_ward_entries
from wardflow.sources.settings import typed_settings


def test_typed_settings(spark):
    # made-up settings rows for the test
    rows = [("thanglv", "03/2026"), ("toathuoc.thoigianratoa", "canhbao:1|sophut:15|loaitoa:2"),
            ("ma_benh_kt.soluong", "4"), ("laygiadan", "1"), ("nt.songaylui", None)]
    s = typed_settings(spark.createDataFrame(rows, "name string, value string")).collect()[0]
    assert (s.period_month, s.period_year) == ("03", "2026")
    assert (s.overlap_warn, s.overlap_minutes, s.overlap_mode) == (1, 15, 2)
    assert s.diagnosis_limit == 4 and s.laygiadan == 1 and s.laygiadv == 0
    assert s.look_back_days == 60
    for value, want in (("abc", 90), ("0", 90), ("30", 30)):
        s = typed_settings(spark.createDataFrame([("nt.songaylui", value)], "name string, value string")).collect()[0]
        assert s.look_back_days == want
    s = typed_settings(spark.createDataFrame([("x", "y")], "name string, value string")).collect()[0]
    assert s.look_back_days == 90


def test_ward_entries_defaults_and_bad_fields(spark):
    # made-up ward entries for the test
    rows = [("voucher_lines", {"line_id": "7", "voucher_id": "HD1", "issued_at": "05/02/2026 08:30:00",
                               "voucher_date": "05/02/2026", "quantity": "3", "deleted": "", "note": "null",
                               "days": "x"})]
    out = append_ward_entries(spark.createDataFrame(rows, "table_name string, fields map<string,string>")).collect()
    assert len(out) == 1 and out[0].key == 7
    assert '"issued_at":"2026-02-05T08:30:00.000"' in out[0].row and '"deleted":0' in out[0].row
    assert out[0].bad_fields == ["days"]


def test_ward_entries_generate_code_that_the_jvm_compiles(spark):
    entries = spark.createDataFrame([("treatments", {}), ("voucher_lines", {}), ("service_orders", {})], "table_name string, fields map<string,string>")
    for table in ("treatments", "voucher_lines", "service_orders"):
        plan = parse_ward_entries(entries, table)._jdf.queryExecution()
        stages = spark._jvm.org.apache.spark.sql.execution.debug.__getattr__("package").codegenStringSeq(plan.executedPlan())
        sizes = [stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())]
        assert sizes and max(sizes) <= 8000


def test_ward_entries_take_shorter_times_and_any_null(spark):
    # made-up ward entries for the test
    times = {"05/02/2026 08:30:01.5": "08:30:01.500", "05/02/2026 08:30:01": "08:30:01.000", "05/02/2026 08:30": "08:30:00.000", " 05/02/2026 ": "00:00:00.000"}
    rows = [("voucher_lines", {"line_id": str(i), "issued_at": text, "voucher_id": "NuLL", "drug_id": "null "}) for i, text in enumerate(times)]
    out = append_ward_entries(spark.createDataFrame(rows, "table_name string, fields map<string,string>")).orderBy("key").collect()
    for row, time in zip(out, times.values()):
        assert f'"issued_at":"2026-02-05T{time}"' in row.row and '"voucher_id":null' in row.row and '"drug_id":"null "' in row.row
        assert row.bad_fields == []
