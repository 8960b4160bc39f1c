"""Queries that run each corpus operator on an input directory with its production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duetlens.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    toxicity,
    training_order,
)
from duetlens.llm.top_k import top_k
from duetlens.sources.scratch import create_scratch_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's insult, contempt and toxicity probabilities, and whether it is flagged as toxic."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_from_binary_labels(docs, read_table(spark, data_dir, "labels"))
    scores = (
        F.col("toxicity")[name].alias(f"{name}_score") for name in model.categories
    )
    return model.score(docs).select(
        "doc_id",
        *scores,
        (F.col("toxicity.toxic") >= TOXICITY_THRESHOLD).alias("toxic"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's 10-gram overlap with the benchmark: matched word count, items and spans."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    overlaps = decontamination.with_overlap(docs, benchmark).select(
        "doc_id", "overlap.*"
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines. Return each document's text and removed line numbers."""
    deduplicated = line_dedup.dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated.withColumn("n_removed", F.size("removed_lines").cast("long"))


def training_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled binary shards to the shared scratch folder. Return each sequence's location."""
    docs = read_table(spark, data_dir, "documents")
    return training_order.write_training_order(
        docs, create_scratch_folder(spark, "training-order").path
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location of each document piece in the packed sequences, with a checksum of its token ids."""
    pieces = packing.explode_pieces(
        packing.pack_sequences(read_table(spark, data_dir, "documents"))
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a 0.85 similarity threshold on five-word shingles."""
    return near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score. Labels for about 20% of documents are held out for evaluation."""
    is_held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = quality.score_quality(
        read_table(spark, data_dir, "documents"), train_labels
    )
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other rows by inner product for each embedding whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return top_k(embeddings, embeddings.filter(F.col("vec_id") % 100 == 0))
