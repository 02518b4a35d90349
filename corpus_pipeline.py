"""Cleans a corpus and packs it for training, stage by stage.

``run(spark, data_dir)`` sends the folder's documents through all ``STAGES``. Each
stage is a function of the session, the documents left so far and the folder, and
its result is written as Parquet in the cluster's shared folder and read again by the
next one, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm import decontaminate, jobs, line_repeats, near_copies, packing, toxicity
from txnwatch.session import run_dir
from txnwatch.sources.tables import read_table


def without_toxic_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity machine, trained on the folder's labels, lets pass."""
    scored = toxicity.toxicity_scores(docs, jobs.toxicity_machine(spark, data_dir), score_column="_toxic")
    return scored.where(F.col("_toxic") < jobs.TOXIC_FROM).select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without the passages of 50 words or more that stand earlier.

    A document that consists of such passages goes; one that was blank before stays.
    """
    kept = line_repeats.without_repeated_passages(docs, removed_column="_removed")
    kept = kept.where((F.col("_removed") == 0) | F.col("text").rlike(r"\S")).select(docs.columns)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns) if "n_chars" in docs.columns else kept


def row_key(docs: DataFrame) -> Column:
    """The document's id or, without one, a hash of its text that sorts before any usual id."""
    low = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(-(1 << 63))
    return F.coalesce(docs["doc_id"].cast("long"), low)


def one_of_each_near_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document of smallest id of each group of near copies; one without an id comes first.

    Texts without words are no copies of each other and all stay.
    """
    nameless = F.col("doc_id").isNull() & F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    docs = docs.where(~nameless).union(docs.where(nameless).dropDuplicates(["text"]))
    groups = near_copies.near_copy_groups(docs.select(row_key(docs).alias("doc_id"), "text"))
    others = groups.where("id <> component").select(F.col("id").alias("_copy"))
    return docs.join(others, row_key(docs) == others["_copy"], "left_anti")


def without_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents, with or without an id, of which less than a twentieth stands in the benchmark."""
    keyed = docs.select(row_key(docs).alias("doc_id"), "text")
    hits = decontaminate.benchmark_hits(keyed, read_table(spark, data_dir, "benchmark"))
    found = hits.where(decontaminate.contaminated()).select(F.col("id").alias("_found"))
    return docs.join(found, row_key(docs) == found["_found"], "left_anti")


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token sequences of all documents, neighbours in content side by side.

    Strings of control tokens in a text stay text, so no document can end another.
    """
    return packing.packed_sequences(docs, jobs.tokenizer_file(), control_as_text=True).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line dedup", without_repeated_passages),
    ("near copies", one_of_each_near_copy),
    ("benchmark decontamination", without_benchmark_text),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send ``documents`` through all stages; the last one's result."""
    folder = run_dir(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
