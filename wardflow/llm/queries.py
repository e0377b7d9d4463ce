"""The corpus operations applied to the tables of one folder.

Every function takes ``(spark, base_dir)``; ``base_dir`` holds one Parquet dataset
per table.  Tokenizer files come from the folder that ``TOKENIZER_DIR`` names, or
from the argument.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.llm import filter_audit, licenses, middle_filling, near_duplicates, neighbours, packing, pieces, quality, secret_spans, set_join, token_files, top_scores, url_rules
from wardflow.llm.common import clean_vectors
from wardflow.session import ensure_checkpoint_dir_for
from wardflow.sources.tables import table_path

RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block"), ("net", "/fr/", "block")]
#: Texts scored below this are held to be of low quality.
GOOD = 0.3


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def vocabulary(folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def vector_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector, by inner product."""
    vectors = clean_vectors(table(spark, base_dir, "embeddings"), "vec_id", "embedding").where(F.exists("vector", lambda x: x != 0))
    return neighbours.nearest_neighbours(vectors.where("id % 20 = 0"), vectors)


def license_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices in every document, with their labels."""
    found = licenses.find_licenses(table(spark, base_dir, "documents"))
    base = F.filter("spans", lambda span: span.exact)
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda span: span.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(F.transform(base, lambda span: span.start)).alias("first_word"),
        F.array_max(F.transform(base, lambda span: span.start)).alias("last_word"), labels(base).alias("base_labels"), labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda span: span.score)), F.lit(0.0)).alias("score"), "spans")


def piece_ids(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, and whether decoding them gives its text again."""
    docs, model = table(spark, base_dir, "documents"), os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(docs, model), model)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.length("text").cast("long").alias("decoded_chars"), F.crc32(F.encode("text", "UTF-8")).alias("decoded_crc32"))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rule and the verdict for every page's url."""
    return url_rules.judge_urls(table(spark, base_dir, "pages"), spark.createDataFrame(RULES, "host string, path string, verdict string"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of the base ones."""
    found = secret_spans.find_secrets(table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, secret_spans.ORDER))
    line = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(":", F.get(kinds, span["rank"]), span.start, span.end)), ",")
    base = F.filter("spans", lambda span: span["rank"] < len(secret_spans.BASE))
    of_kind = lambda rank: F.filter("spans", lambda span: span["rank"] == rank)
    counts = [F.size(of_kind(rank)).cast("long").alias(f"n_{kind}") for rank, (kind, _, _) in enumerate(secret_spans.BASE)]
    return found.select(F.col("doc_id").cast("long"), *counts, F.sha2(line(base), 256).alias("base_sha256"), line(F.col("spans")).alias("spans"))


def packed_pieces(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4,096 ids."""
    pieces_ = packing.pack_documents(table(spark, base_dir, "documents"), vocabulary(tokenizers))
    return pieces_.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_file_index(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Writes all documents' ids to token files in the shared checkpoint folder and indexes them from there."""
    path = f"{ensure_checkpoint_dir_for(spark).rstrip('/')}/token-files-{uuid.uuid4()}"
    token_files.write_token_files(table(spark, base_dir, "documents"), path, vocabulary(tokenizers), end_id=2)
    return token_files.token_index(spark, path)


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's quality, learned from the labelled rows outside the held-out fifth."""
    docs, held_out = table(spark, base_dir, "documents"), F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    net = quality.fit_quality(docs, table(spark, base_dir, "labels").where(~held_out))
    scored = docs.select(F.col("doc_id").cast("long"), held_out.alias("held_out"), quality.quality_score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of near duplicates, and whether it is the one to keep."""
    return near_duplicates.near_duplicates(table(spark, base_dir, "documents")).drop("class", "group", "key")


def vector_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 largest integer inner products for every fiftieth vector."""
    vectors = clean_vectors(table(spark, base_dir, "embeddings"), "vec_id", "embedding").withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256)))
    return top_scores.top_scores(vectors.where("id % 50 = 0"), vectors)


def middle_filling_digests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fill-in-the-middle form, with digests of the new text and of the one rebuilt from it."""
    return middle_filling.with_digests(middle_filling.fill_in_middle(middle_filling.to_seekable(table(spark, base_dir, "documents"))))


def filter_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """What five filters remove from each source's documents at every step of all their orders.

    They take short texts (A), repetitive ones (B), ones in capitals (C), ones with
    markup characters (D), and copies of a text with a smaller doc_id (E).
    """
    masks = filter_audit.failure_masks(table(spark, base_dir, "documents"), "source", filter_audit.text_failures(F.col("text")))
    return filter_audit.audit_orders(masks, table(spark, base_dir, "labels"), "ABCDE")


def similar_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of texts that share 90 percent of their three-word shingles."""
    return set_join.similar_sets(table(spark, base_dir, "documents")).drop("class")
