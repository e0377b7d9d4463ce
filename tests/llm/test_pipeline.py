"""Stages of the corpus pipeline on documents made up for the tests; the credentials in them are invented."""

import corpus_pipeline

FIELDS = "doc_id long, text string, n_chars int, Spans string, `class` string, `group` string"


def documents(spark, *texts):
    return spark.createDataFrame([(i, text, len(text or ""), f"s{i}", "c", "g") for i, text in enumerate(texts, 1)], FIELDS)


def test_masking_keeps_columns_and_clean_texts(spark):
    docs = documents(spark, "all is well", "password = hunter2hunter2", None, "")
    got = corpus_pipeline.mask_secrets(spark, docs, "")
    assert got.columns == docs.columns
    rows = {row.doc_id: row for row in got.collect()}
    assert [rows[i].Spans for i in range(1, 5)] == ["s1", "s2", "s3", "s4"]
    assert rows[1].text == "all is well" and "hunter2" not in rows[2].text and not rows[3].text and rows[4].text == ""
    assert rows[2].n_chars == len(rows[2].text)
    assert corpus_pipeline.mask_secrets(spark, docs.limit(0), "").collect() == []


def test_one_of_each_group_of_copies_stays(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = documents(spark, text, text + " more", "something else entirely is written in here", None, "", text)
    got = corpus_pipeline.keep_distinct(spark, docs.union(docs.where("doc_id = 3")), "")
    assert got.columns == docs.columns
    assert sorted(row.doc_id for row in got.collect()) == [1, 3, 4, 5]


def test_kept_documents_pass_no_python_and_no_shuffle(spark):
    docs = documents(spark, "something else entirely is written in here", None, "a b c")
    plan = corpus_pipeline.keep_distinct(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and " hashpartitioning" not in plan
