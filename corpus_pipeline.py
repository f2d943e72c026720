"""The corpus pipeline: from raw documents to packed training sequences.

Each stage reads all that the stage before it kept.  ``run`` writes every
stage's result to the shared work folder and reads it again, so a lost executor
or a restart within a stage never reaches back further than that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsgauge.llm.contamination import remove_contaminated
from newsgauge.llm.near_duplicates import remove_near_duplicates
from newsgauge.llm.packing import pack_sequences
from newsgauge.llm.repeated_lines import remove_repeated_lines
from newsgauge.llm.support import WorkTables
from newsgauge.llm.tokens import vocabulary_file
from newsgauge.llm.toxicity import remove_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity score rejects."""
    return remove_toxic(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    return remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return remove_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_sequences(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    tables = WorkTables(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        docs = tables.save(stage(spark, docs, sf_dir), f"stage-{i}")
    return docs
