"""Entries typed in the ward application, turned into table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wardflow.sources.schemas import SCHEMAS

# Columns that take a value when the ward application leaves them empty.
DEFAULTS = {"deleted": "0", "from_emr": "0", "dispensed": "0", "paid": "0", "execution_state": "0"}

WARD_TABLES = ("treatments", "voucher_lines", "service_orders")


def _typed(text, dtype: T.DataType):
    t = F.trim(text)
    if isinstance(dtype, T.TimestampNTZType):
        return F.try_to_timestamp(t, F.lit("dd/MM/yyyy[ HH:mm[:ss[.SSSSSS]]]")).cast(T.TimestampNTZType())
    if isinstance(dtype, T.DateType):
        return F.to_date(F.try_to_timestamp(t, F.lit("dd/MM/yyyy")))
    if isinstance(dtype, T.StringType):
        return text
    return t.try_cast(dtype)


def parse_ward_entries(entries: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from ward entries ``(table_name, fields map<string,string>)``.

    Empty text and the literal text 'null' become NULL, then a column's
    default if it has one; dates are day-first.  ``bad_fields`` lists the
    fields that had text but did not parse.
    """
    schema = SCHEMAS[table]
    places = {f.name: place for place, f in enumerate(schema.fields)}

    def filled(text):
        return F.when(~((text == "") | ((F.length(text) == 4) & (F.lower(text) == "null"))), text)

    def cells(dtype: T.DataType, names: list[str]):
        """Text and value of every field of a type."""
        defaults = F.array(*[F.lit(DEFAULTS.get(name)).cast("string") for name in names])
        texts = F.transform(F.array(*[F.col("fields").getItem(name) for name in names]),
                            lambda text, i: F.coalesce(filled(text), F.get(defaults, i)))
        return F.transform(texts, lambda text: F.struct(text.alias("text"), _typed(text, dtype).alias("value")))

    def bad_places(group: str, names: list[str]):
        place = F.array(*[F.lit(places[name]) for name in names])
        found = F.transform(group, lambda cell, i: F.when(cell["text"].isNotNull() & cell["value"].isNull(), F.get(place, i)))
        return F.filter(found, lambda x: x.isNotNull())

    # One expression parses all fields of a type.  With one for each field, the code generated
    # for a row is too long for the JVM to compile, and runs many times slower.
    types = list(dict.fromkeys(f.dataType for f in schema.fields))
    groups = {f"_{i}": [f.name for f in schema.fields if f.dataType == dtype] for i, dtype in enumerate(types)}
    e = entries.where(F.col("table_name") == table) \
        .select(*[cells(dtype, names).alias(group) for dtype, (group, names) in zip(types, groups.items())])
    value = {name: F.col(group)[i]["value"] for group, names in groups.items() for i, name in enumerate(names)}
    bad = F.array_sort(F.concat(*[bad_places(group, names) for group, names in groups.items()]))
    all_names = F.array(*map(F.lit, places))
    return e.select(*[value[name].alias(name) for name in places],
                    F.transform(bad, lambda place: F.get(all_names, place)).alias("bad_fields"))


def append_ward_entries(entries: DataFrame) -> DataFrame:
    """Every ward entry as a typed row of its table: (table_name, key, row as JSON, bad_fields)."""
    parts = []
    for table in WARD_TABLES:
        key = "sheet_id" if table == "treatments" else "line_id"
        typed = parse_ward_entries(entries, table)
        data = [c for c in typed.columns if c != "bad_fields"]
        parts.append(typed.select(F.lit(table).alias("table_name"), F.col(key).alias("key"),
                                  F.to_json(F.struct(*data), {"ignoreNullFields": "false"}).alias("row"),
                                  "bad_fields"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
