"""Helpers that the corpus operators share: working tables, free column names, labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.session import fresh_folder


class WorkTables:
    """Parquet tables of one run, kept in the folder that all executors share.

    Writing a table cuts the lineage before it, so a lost executor costs only
    the tasks that it held.  ``drop`` deletes a table that this object wrote
    and that no later step reads.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.root = fresh_folder(spark, purpose)
        self._written: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._written.add(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        path = f"{self.root}/{name}"
        if path in self._written:
            target = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            conf = self.spark.sparkContext._jsc.hadoopConfiguration()
            target.getFileSystem(conf).delete(target, True)
            self._written.remove(path)


def free_name(df: DataFrame, base: str) -> str:
    """``base``, lengthened until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def fold_of(doc_id: str, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def training_rows(documents: DataFrame, labels: DataFrame, label: str, folds: int,
                  held_out: int, max_rows: int) -> DataFrame:
    """``doc_id, text, label`` of the rows that a model may learn from.

    Rows of the fold ``held_out`` and rows without a 0/1 label are left out.
    Of the rest, the ``max_rows`` with the smallest hash of their id are used,
    which bounds the id list that is broadcast to the text scan.
    """
    chosen = (labels.select(F.col("doc_id"), F.col(label).cast("int").alias("label"))
              .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1)
                     & (fold_of("doc_id", folds) != held_out))
              .groupBy("doc_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "doc_id"))
