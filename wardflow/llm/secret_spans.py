"""Credentials in texts, including ones whose parts are only telling together.

Labelled secrets, access keys and long hexadecimal runs count by themselves.
Other parts of a credential are weak evidence: a login name, an endpoint, an
unlabelled random-looking string.  They are joined by interval, each with the
parts at most ``scope`` characters before or after it, and reported only when the
parts that complete them are there.

All of it is built-in column functions on one row at a time, so texts are never
shuffled and no Python runs on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Kind, pattern, and the pattern that what it finds must match besides.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE = (
    ("assign", ASSIGN, r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{6,}$"""),
    ("access", r"AKIA[A-Z0-9]{16,}", None),
    ("hex", r"[0-9a-f]{24,}", None),
)
WEAK = (
    ("login", r"(?i:user|username|login|client_?id|account)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9+/_.@=-]{3,}", None),
    ("endpoint", r"[A-Za-z][A-Za-z0-9+.-]{1,15}://[^\s\"'<>]{4,}", None),
    ("opaque", r"[A-Za-z0-9+/_=-]{20,}", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"),
)
#: Every weak kind with groups of kinds: one of each group must be within its scope.
COMPLETED_BY = {
    "login": [("assign", "hex", "opaque")],
    "endpoint": [("access", "login"), ("assign", "hex", "opaque")],
    "opaque": [("access", "login")],
}
ORDER = [kind for kind, _, _ in BASE + WEAK]
SHORTEST = {"assign": 7, "access": 20, "hex": 24, "login": 8, "endpoint": 9, "opaque": 20}


def places(text: Column, kind: str, pattern: str, check: str | None) -> Column:
    """Spans of a pattern's matches from left to right, as array<struct<start, rank, end>>."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)  # one more than matches
    rank = F.lit(ORDER.index(kind))
    steps = F.zip_with(found, F.slice(gaps, F.lit(1), F.size(found)), lambda match, gap: F.struct(
        F.length(gap).alias("gap"), F.length(match).alias("size"), (F.lit(True) if check is None else match.rlike(check)).alias("counts")))
    none = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,rank:int,end:int>>").alias("spans"))
    walked = F.aggregate(steps, none, lambda done, step: F.struct(
        (done.at + step.gap + step["size"]).alias("at"),
        F.when(step.counts, F.concat(done.spans, F.array(F.struct((done.at + step.gap).alias("start"), rank.alias("rank"), (done.at + step.gap + step["size"]).alias("end"))))).otherwise(done.spans).alias("spans")))
    return F.when(F.size(found) > 0, walked.spans).otherwise(none.spans)


def linked(spans: Column, scope: int) -> Column:
    """All base spans, and the weak ones that the parts around them complete."""
    rank = {kind: i for i, kind in enumerate(ORDER)}

    def most(size: Column | int) -> Column:
        """Spans of a kind don't overlap, so no more than these begin within so many characters."""
        return F.ceil(F.lit(size) * sum(1 / shortest for shortest in SHORTEST.values()) + len(SHORTEST)).cast("int")

    def counts(span: Column, i: Column, long: Column) -> Column:
        # Earlier spans begin within twice the scope, unless they are longer than it.
        first = F.greatest(i - most(2 * scope), F.lit(0))
        around = F.concat(F.slice(spans, first + 1, i - first + 1 + most(span.end - span.start + scope)), long)

        def one_of(kinds: tuple[str, ...]) -> Column:
            return F.exists(around, lambda other: other["rank"].isin([rank[kind] for kind in kinds]) & (other.end.between(span.start - scope, span.start) | other.start.between(span.end, span.end + scope)))

        covered = F.exists(around, lambda other: (other["rank"] < len(BASE)) & (other.start < span.end) & (other.end > span.start))
        complete = reduce(lambda a, b: a | b, ((span["rank"] == rank[kind]) & reduce(lambda a, b: a & b, map(one_of, groups)) for kind, groups in COMPLETED_BY.items()))
        return (span["rank"] < len(BASE)) | (complete & ~covered)

    longer = F.array(F.filter(spans, lambda span: span.end - span.start > scope))
    kept = F.transform(longer, lambda long: F.filter(spans, lambda span, i: counts(span, i, long)))[0]
    return F.when(F.size(spans) > 0, kept).otherwise(spans)


def find_secrets(docs: DataFrame, text_col: str = "text", out_col: str = "spans", scope: int = 200) -> DataFrame:
    """``docs`` with the column ``out_col``: array<struct<start, rank, end>> by start, then kind.

    Places count code points from 0, end exclusive; ``rank`` numbers the kinds in
    ``ORDER``.  A null text counts as empty and has no spans; rows are judged one
    by one, so repeated rows and repeated ids stay as they are.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    found = docs.withColumn(out_col, F.array_sort(F.concat(*(places(text, *kind) for kind in BASE + WEAK))))
    return found.withColumn(out_col, linked(F.col(out_col), scope))


def masked(text: Column, spans: Column, mask: str = "[secret]") -> Column:
    """The text with ``mask`` in place of every span; overlapping spans get one."""
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    done = F.aggregate(spans, start, lambda done, span: F.struct(
        F.when(span.start < done.at, done.text).otherwise(F.concat(done.text, F.substr(text, done.at + 1, span.start - done.at), F.lit(mask))).alias("text"),
        F.greatest(done.at, span.end).alias("at")))
    return F.when(F.size(spans) > 0, F.concat(done.text, F.substr(text, done.at + 1))).otherwise(text)
