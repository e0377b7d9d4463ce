"""Parsing requests received from the medical-record system.

A request is one ``inbox`` row: ``path`` names the kind (its last segment),
``body`` is JSON text and ``query`` holds URL parameters.  Each body is parsed
exactly once, into a ``map<string,string>`` (``body_map``): nested objects and
arrays stay as their JSON text, numbers and booleans as their JSON spelling.
That keeps unknown and very long extra keys harmless, tells an absent key
(``map_contains_key`` false) from a JSON null, and lets kind-specific
helpers parse only the nested parts they need.

A body that is not a JSON object keeps its row with ``parse_ok`` false and
NULL keys; it is never a job failure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.functions.columns import blank_to_null

S = T.StringType()
BODY_MAP = T.MapType(S, S)
ENTRY_LIST = T.ArrayType(T.MapType(S, S))

KINDS = ("treatment", "prescription", "service-order", "imaging-result", "return-drug",
         "cancel-service", "void-prescription", "void-sheet", "sign-sheet")

INGESTED_COLUMNS = ["request_id", "seq", "kind", "parse_ok", "patient_id", "visit_id",
                    "record_id", "sheet_id"]


def kind_of(path: str | Column = "path") -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.element_at(F.split(p, "/"), -1)


def only_kinds(inbox: DataFrame, kinds: tuple[str, ...] | list[str] | None) -> DataFrame:
    """Keep requests of the given kinds; an ``endswith`` filter reaches the scan."""
    if not kinds:
        return inbox
    cond = None
    for k in kinds:
        c = F.col("path").endswith("/" + k)
        cond = c if cond is None else (cond | c)
    return inbox.where(cond)


def body_field(name: str, m: str | Column = "body_map") -> Column:
    """A body key's raw value: NULL when absent or JSON null."""
    mc = F.col(m) if isinstance(m, str) else m
    return mc.getItem(name)


def has_key(name: str, m: str | Column = "body_map") -> Column:
    mc = F.col(m) if isinstance(m, str) else m
    return F.map_contains_key(mc, F.lit(name))


def code(name: str, m: str | Column = "body_map") -> Column:
    """A code sent in the body: trimmed, '' and absent as NULL."""
    return blank_to_null(body_field(name, m))


def entries(name: str, m: str | Column = "body_map") -> Column:
    """A nested array of objects (``Prescriptions``...) as ``array<map>``."""
    return F.from_json(body_field(name, m), ENTRY_LIST)


def parse_requests(inbox: DataFrame, kinds: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Typed request keys for every inbox row (resends included).

    Columns: the inbox columns, ``kind``, ``parse_ok``, ``body_map`` and the
    stay keys.  ``patient_id`` is ``PatientCode`` trimmed and upper-cased, or
    the URL parameter ``mabn`` when the body lacks the key; ``record_id`` is
    ``MedicalRecordNo`` trimmed, or ``maba`` likewise; ``sheet_id`` is
    ``TPCode`` when it is a 64-bit integer.  '' and JSON null give NULL.
    """
    df = only_kinds(inbox, kinds)
    m = F.from_json(F.col("body"), BODY_MAP)
    df = df.withColumn("kind", kind_of("path")).withColumn("body_map", m)
    query = F.col("query")
    patient = F.when(has_key("PatientCode"), F.upper(code("PatientCode"))) \
        .otherwise(F.upper(blank_to_null(query.getItem("mabn"))))
    record = F.when(has_key("MedicalRecordNo"), code("MedicalRecordNo")) \
        .otherwise(blank_to_null(query.getItem("maba")))
    sheet_text = F.trim(body_field("TPCode"))
    sheet = F.when(sheet_text.rlike(r"^[+-]?\d+$"), sheet_text.try_cast(T.LongType()))
    ok = F.col("body_map").isNotNull()
    return (df.withColumn("parse_ok", ok)
              .withColumn("patient_id", F.when(ok, patient))
              .withColumn("visit_id", F.when(ok, code("AdmissionCode")))
              .withColumn("record_id", F.when(ok, record))
              .withColumn("sheet_id", F.when(ok, sheet)))


def ingest_requests(inbox: DataFrame) -> DataFrame:
    """One typed row per received request, unparsable bodies included."""
    return parse_requests(inbox).select(*INGESTED_COLUMNS)


def parsed_requests(inbox: DataFrame, kinds: tuple[str, ...] | list[str] | None = None) -> DataFrame:
    """Requests whose body parsed, restricted to ``kinds``."""
    return parse_requests(inbox, kinds).where(F.col("parse_ok"))
