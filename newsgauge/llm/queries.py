"""The corpus reports: each reads its tables from a data folder and returns one result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.llm import (
    contamination,
    manifest,
    near_duplicates,
    neighbours,
    packing,
    phrases,
    quality,
    repeated_lines,
    repeated_passages,
    secrets,
    similar_texts,
    token_store,
    toxicity,
)
from newsgauge.llm.support import fold_of
from newsgauge.llm.tokens import vocabulary_file
from newsgauge.session import fresh_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _predictions(documents: DataFrame, score, folds: int, held_out: int) -> DataFrame:
    """Score, fold and prediction of every document."""
    scored = documents.select("doc_id", score.alias("score"))
    return scored.select("doc_id", (fold_of("doc_id", folds) == held_out).alias("held_out"), "score",
                         F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(documents, _table(spark, data_dir, "labels"))
    return _predictions(documents, toxicity.toxicity_column(model),
                        toxicity.FOLDS, toxicity.HELD_OUT_FOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, by an additive model learned outside the held-out fold."""
    documents = _table(spark, data_dir, "documents")
    model = quality.train_quality(documents, _table(spark, data_dir, "labels"))
    return _predictions(documents, quality.quality_column(model), quality.FOLDS, quality.HELD_OUT_FOLD)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern and all spans as ``kind:start:end``."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "entropy")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document, with the verdict on the document."""
    found = contamination.benchmark_overlap(_table(spark, data_dir, "documents"),
                                            _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that each document loses to an earlier one, and a digest of what stays."""
    kept = F.col("kept")
    return (repeated_lines.with_unique_lines(_table(spark, data_dir, "documents").select("doc_id", "text"), "kept")
            .select("doc_id", kept["n_lines"].alias("n_lines"), kept["n_dropped"].alias("n_dropped"),
                    F.sha2(kept["text"], 256).alias("kept_sha256")))


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents' token ids to a new store and summarise what it gives back."""
    path = fresh_folder(spark, "tokens")
    token_store.write_tokens(_table(spark, data_dir, "documents"), path, vocabulary_file())
    return token_store.read_checksums(spark, path)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1,024 tokens."""
    return packing.pack_sequences(_table(spark, data_dir, "documents"), vocabulary_file())


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and which document stands for it."""
    return near_duplicates.near_duplicates(_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return neighbours.nearest_neighbours(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes that each document loses to earlier passages, and a digest of what stays."""
    found = repeated_passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proofs for every document, tried on copies of which half have lost their line breaks."""
    documents = _table(spark, data_dir, "documents")
    damaged = F.when(fold_of("doc_id", 2) == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    fields = [damaged if name == "text" else F.col(name) for name in manifest.LEAF_FIELDS]
    found = manifest.dataset_manifest(documents, {"copy": manifest.leaf_digest(fields)})
    siblings = F.flatten(F.zip_with("before", "after", lambda before, after: F.array(before, after)))
    found = found.withColumn("folded_root", manifest.folded_root(F.col("copy"), F.col("before"), F.col("after")))
    return found.select("doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def similar_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document whose four-word shingles overlap with another's by 85% or more."""
    return similar_texts.similar_texts(_table(spark, data_dir, "documents"))


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return phrases.leading_phrases(phrases.mine_phrases(_table(spark, data_dir, "documents")))
