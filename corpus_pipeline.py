"""From raw documents to packed training sequences.

Four stages, each a function of ``(spark, docs, base_dir)``: low-quality documents
go, one document of each group of near duplicates stays, secrets are masked, and
what is left is packed.  All but the last return documents with the columns they
came with.  ``run`` writes every stage's result before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import near_duplicates as near
from wardflow.llm import packing, quality, queries, secret_spans
from wardflow.llm.text_pairs import MOST_BROADCAST, row_key
from wardflow.session import ensure_checkpoint_dir_for

#: A character that isn't ASCII white space.
WORD = r"[^\x20\x09-\x0D]"


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    net = quality.fit_quality(docs, queries.table(spark, base_dir, "labels"))
    return docs.where(quality.quality_score(F.col("text"), net) >= queries.GOOD)


def keep_distinct(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id; all without words."""
    found = near.near_duplicates(docs).where("class is not null").groupBy("group", F.col("doc_id").alias("id"), "class", "key").agg(F.count("*").alias("copies"))
    first = found.groupBy("group").agg(F.min(F.struct("id", "class", "key", "copies")).alias("first")).select("first.key", "first.copies").checkpoint()
    chosen = F.broadcast(first) if first.count() <= MOST_BROADCAST else first
    rows = docs.select(F.struct(*(F.col(f"`{name}`") for name in docs.columns)).alias("row"), row_key().alias("key"), F.coalesce(F.col("text").rlike(WORD), F.lit(False)).alias("worded"))
    kept = rows.join(chosen, "key", "left").where("copies = 1 or not worded").select("row.*")
    # Of a chosen document whose row is repeated, one row stays.
    repeated = first.where("copies > 1")
    return kept if repeated.isEmpty() else kept.union(rows.where("worded").join(repeated, "key").dropDuplicates(["key"]).select("row.*"))


def mask_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with a mask in place of every credential found."""
    spans, taken = "spans", {name.lower() for name in docs.columns}
    while spans in taken:
        spans += "_"
    found = secret_spans.find_secrets(docs, out_col=spans).withColumn("text", secret_spans.masked(F.col("text"), F.col(spans))).drop(spans)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else found


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of documents in training sequences of at most 4,096 ids."""
    return packing.pack_documents(docs, queries.vocabulary(None))


STAGES = [("quality", keep_good), ("near_duplicates", keep_distinct), ("secrets", mask_secrets), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of a folder."""
    docs = queries.table(spark, base_dir, "documents")
    folder = f"{ensure_checkpoint_dir_for(spark).rstrip('/')}/corpus-{uuid.uuid4()}"
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
