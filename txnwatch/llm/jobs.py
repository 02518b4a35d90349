"""The corpus operators applied to the tables of a data folder.

Every job takes the session and the folder that holds ``documents.parquet`` and its
sister tables, reads whole tables and returns one row per document, page, query or
piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm import decontaminate, language_model, line_repeats, near_copies, nearest, packing, personal_data, substring_repeats, toxicity, warc
from txnwatch.session import run_dir
from txnwatch.sources.tables import read_table

#: A text counts as toxic from this probability on.
TOXIC_FROM = 0.3
#: Labelled texts of each label that the toxicity machine learns from, at most.
LABELLED_TEXTS = 2500


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def held_out(doc_id: Column) -> Column:
    """Rows kept from training: every fourth by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_machine(spark: SparkSession, data_dir: str) -> toxicity.Machine:
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxicity.fit(*toxicity.labelled_sample(documents, labels, "doc_id", "text", "toxic", LABELLED_TEXTS))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a machine trained on the labelled ones."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.toxicity_scores(documents, toxicity_machine(spark, data_dir))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that stand earlier."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_repeats.without_repeated_passages(documents, removed_column="lines_removed")


def near_copies_by_shingles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 of 100 four-word shingles or more."""
    groups = near_copies.near_copy_groups(read_table(spark, data_dir, "documents"), shingle_words=4, min_percent=85)
    return groups.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in the benchmark, and in which items."""
    hits = decontaminate.benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return hits.select(
        F.col("id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        decontaminate.contaminated().alias("contaminated"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 2048-token sequences, with a checksum of each piece."""
    pieces = packing.packed_sequences(read_table(spark, data_dir, "documents"), tokenizer_file())
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors to every fiftieth one, among all."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = nearest.nearest_vectors(vectors.where("vec_id % 50 = 0"), vectors)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back from them."""
    folder = run_dir(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), folder)
    page = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).cast("long")
    records = warc.read_archives(spark, folder).where("type <> 'gap'")
    return records.select(
        page("record_id").alias("page_id"),
        "payload_bytes",
        F.when(F.col("type") == "response", F.sha1("payload")).otherwise(F.col("digest")).alias("payload_digest"),
        F.col("type").alias("record_type"),
        page("refers_to").alias("refers_to"),
    )


def private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, a digest of the fixed patterns' spans, and all spans."""
    documents = read_table(spark, data_dir, "documents")
    found = personal_data.personal_data(documents, personal_data.fit_all(documents))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    fixed = F.filter("spans", lambda s: s["score"] == 1)
    of_kind = lambda kind: F.filter(fixed, lambda s: s["kind"] == kind)
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select(F.col("id").alias("doc_id"), *counts, F.sha2(named(fixed).cast("binary"), 256).alias("base_sha256"), named("spans").alias("spans"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document without the bytes of 100-byte strings that stand earlier."""
    return substring_repeats.without_repeated_bytes(read_table(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, by a model of nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    scored = language_model.text_scores(read_table(spark, data_dir, "documents"), ~held_out)
    return scored.select(F.col("id").alias("doc_id"), (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
