"""Imaging and request-log jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators import imaging
from wardflow.sources import requests as rq
from wardflow.sources import sinks
from wardflow.sources.tables import Tables


def extract_images(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Image rows of every imaging result; with ``out_dir``, also write the files."""
    images = imaging.extract_images(rq.parsed_requests(Tables(spark, base_dir).inbox, ["imaging-result"]))
    if out_dir:
        imaging.write_image_files(images, out_dir)
    return images


def clean_report_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return imaging.clean_report_text(rq.parsed_requests(Tables(spark, base_dir).inbox, ["imaging-result"]))


def export_csv(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The request log as CSV text rows; with ``out_dir``, also write the CSV files."""
    text = sinks.inbox_as_text(Tables(spark, base_dir).inbox)
    if out_dir:
        sinks.write_csv(text, out_dir)
    return text


CLEAN_REPORT_TEXT_SQL = """
SELECT request_id,
  replace(replace(replace(replace(json_extract_string(body, '$.KetLuan'), '\\X0D\\X0A', chr(13) || chr(10)),
          '\\X0D', chr(13)), '\\X0A', chr(10)), '\\\\', '\\') AS "KetLuan",
  replace(replace(replace(replace(json_extract_string(body, '$.MoTa'), '\\X0D\\X0A', chr(13) || chr(10)),
          '\\X0D', chr(13)), '\\X0A', chr(10)), '\\\\', '\\') AS "MoTa",
  replace(replace(replace(replace(json_extract_string(body, '$.GhiChu'), '\\X0D\\X0A', chr(13) || chr(10)),
          '\\X0D', chr(13)), '\\X0A', chr(10)), '\\\\', '\\') AS "GhiChu"
FROM inbox
WHERE string_split(path, '/')[-1] = 'imaging-result' AND COALESCE(try(json_type(body)) = 'OBJECT', false)
"""


def match_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return imaging.match_results(rq.parsed_requests(t.inbox, ["imaging-result"]), t.service_orders, t.stays)


def consume_film(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return imaging.consume_film(t.service_orders, t.film_lots)


def post_imaging_results(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Tables(spark, base_dir)
    return imaging.post_imaging_results(rq.parsed_requests(t.inbox, ["imaging-result"]), t.catalog("staff"),
                                        t.stays, t.service_orders)
