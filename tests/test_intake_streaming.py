import base64
import binascii
import json
import os
import re

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from tests.oracle import assert_same, duck, norm
from wardflow.plans import intake
from wardflow.sources.sinks import read_csv
from wardflow.sources.tables import Tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_report_text_matches_reference_sql(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same(intake.clean_report_text(spark, base), duck(base), intake.CLEAN_REPORT_TEXT_SQL, ["request_id"])


def rows_by(df, key):
    return {r[key]: norm(r.asDict()) for r in df.collect()}


def split_table(src_file, out_dir, parts):
    """Write a table as several Parquet files so a stream sees them arrive one by one."""
    table = pq.read_table(src_file)
    n = table.num_rows
    os.makedirs(out_dir, exist_ok=True)
    names = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        names.append((name, chunk))
    return names


def test_export_csv_round_trip(spark, tmp_path, medium_dir):
    out = str(tmp_path / "csv")
    text = intake.export_csv(spark, medium_dir, out_dir=out)
    back = read_csv(spark, out)
    assert rows_by(back, "request_id") == rows_by(text, "request_id")
    header = open(sorted(p for p in (tmp_path / "csv").iterdir() if p.name.endswith(".csv"))[0]).readline()
    assert header.strip() == ",".join(text.columns)


def expected_images(inbox_rows):
    out = {}
    for r in inbox_rows:
        try:
            body = json.loads(r.body)
        except ValueError:
            continue
        if not isinstance(body, dict):
            continue
        imgs = {}
        for k in sorted(body):
            m = re.fullmatch(r"image([0-9]+)", k, flags=re.I)
            v = body[k]
            if m and int(m.group(1)) > 0 and isinstance(v, str) and v != "" and int(m.group(1)) not in imgs:
                imgs[int(m.group(1))] = v
        caps = {}
        for k in sorted(body):
            m = re.fullmatch(r"mota_image([0-9]+)", k, flags=re.I)
            if m and int(m.group(1)) not in caps:
                caps[int(m.group(1))] = body[k]
        gap = 1
        while gap in imgs:
            gap += 1
        for n, v in imgs.items():
            payload = re.sub(r"^data:[^,]*;base64,", "", v)
            try:
                padded = payload + "=" * (-len(payload) % 4)
                data = base64.b64decode(padded, validate=True)
            except (binascii.Error, ValueError):
                data = None
            out[(r.request_id, n)] = (data, caps.get(n), n < gap)
    return out


def test_extract_images_matches_plain_decoding(spark, medium_dir):
    from pyspark.sql import functions as F
    inbox = Tables(spark, medium_dir).inbox.where(F.col("path").endswith("/imaging-result"))
    want = expected_images(inbox.collect())
    got = {(r.request_id, r.image_no): (r.bytes, r.caption, r.in_run)
           for r in intake.extract_images(spark, medium_dir).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k][1:] == want[k][1:], k
        assert (got[k][0] is None) == (want[k][0] is None), k
        if want[k][0] is not None:
            assert bytes(got[k][0]) == want[k][0], k
