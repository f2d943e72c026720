"""Structured Streaming versions of the feed-maintained reports.

The article feed is read as a stream of Parquet files, in file order.  Every
query keeps its progress in a checkpoint folder, so a stopped query restarts
where it left off: no input file is lost or read twice.

* Every micro-batch writes its output as parts named by the batch id, each
  staged and renamed into place; a batch replayed after a failure finds its
  parts already written and skips them, so output is exactly-once.
* Row-level outputs (clean rows, quarantined rows) come from one read of each
  input file per micro-batch.
* Running aggregates are sums per key: each micro-batch is summed on its own and
  added to a stored table whose parts are folded now and then, so the current
  result is read without going through every batch's changes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgauge.functions.columns import all_null, trimmed
from newsgauge.plans import cleaning, emotion, engagement, title_terms
from newsgauge.schema import ARTICLE_SCHEMA, JUNK_SOURCE, RAW_COUNTS
from newsgauge.sources.word_lists import LookupTable, StopWords
from newsgauge.storage import FileStore, PartedTables, RunningTotals


# Input files that one micro-batch reads at most.
FILES_PER_BATCH = 1_000


def article_stream(spark: SparkSession, path: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """The raw article feed as a stream of Parquet files (oldest first)."""
    return (spark.readStream.schema(ARTICLE_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


@dataclass
class StreamRun:
    """Where a streaming report keeps its output and its checkpoints."""

    out_dir: str
    checkpoint_dir: str

    def output(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_dir.rstrip('/')}/{name}"


def _run_available(writer) -> None:
    """Process everything available now, then stop; raise on failure."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# --- clean rows and quarantine -----------------------------------------------

def rejection_reason(junk: str = JUNK_SOURCE):
    """Why a raw record is not clean, or null when it is."""
    src = trimmed("source_name")
    return (F.when(src.isNull(), F.lit("no_source"))
            .when(src == F.lit(junk), F.lit("junk_source"))
            .when(all_null(RAW_COUNTS), F.lit("no_counts")))


def stream_clean_articles(spark: SparkSession, source_path: str, run: StreamRun,
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Append clean rows to a table and rejected rows, with a reason, to a quarantine.

    One streaming query reads each input file once; every micro-batch writes
    its clean part and its quarantined part, each staged and renamed into
    ``batch=<id>`` and skipped if a replayed batch finds it in place.
    Returns the clean table as it stands after all available input.
    """
    store = FileStore(spark)
    clean_dir, quarantine_dir = run.output("clean"), run.output("quarantine")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rejected = batch.withColumn("reason", rejection_reason()).where(F.col("reason").isNotNull())
        store.write_once(cleaning.clean_articles(batch), f"{clean_dir}/batch={batch_id}",
                         f"{clean_dir}/_staging")
        store.write_once(rejected, f"{quarantine_dir}/batch={batch_id}",
                         f"{quarantine_dir}/_staging")
        batch.unpersist()

    _run_available(article_stream(spark, source_path, files_per_batch).writeStream
                   .foreachBatch(write_batch)
                   .option("checkpointLocation", run.checkpoint("clean_articles")))
    return read_batches(spark, clean_dir, cleaning.clean_articles(
        spark.createDataFrame([], ARTICLE_SCHEMA)).schema)


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All micro-batch parts written under ``folder``, without the batch column."""
    if not FileStore(spark).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(folder).drop("batch").select(*schema.fieldNames())


# --- running aggregates ----------------------------------------------------------

# Articles whose sums share one part of a stored table: new articles have new ids, so
# a batch touches few parts.
ARTICLES_PER_PART = 1_000_000
BIGRAM_PARTS = 8


def keep_totals(spark: SparkSession, source_path: str, run: StreamRun, name: str, keys: Sequence[str],
                sums: Callable[[DataFrame], DataFrame], part: Column, files_per_batch: int) -> DataFrame:
    """Add what ``sums`` makes of each micro-batch of raw records; return the current totals.

    ``part`` tells the part of the stored table that a row belongs to.  A batch that is
    replayed after a failure is added once.
    """
    schema = sums(spark.createDataFrame([], ARTICLE_SCHEMA)).schema
    totals = RunningTotals(PartedTables(spark, run.output(name)), name, keys, schema)
    _run_available(article_stream(spark, source_path, files_per_batch).writeStream
                   .foreachBatch(lambda batch, batch_id: totals.add(sums(batch), part, batch_id))
                   .option("checkpointLocation", run.checkpoint(name)))
    return totals.current()


def stream_source_engagement(spark: SparkSession, source_path: str, run: StreamRun,
                             files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Mean engagement per publisher, maintained over the streamed feed.

    The running state is each publisher's sums and counts; late records
    count whatever their publication time.
    """
    sums = keep_totals(spark, source_path, run, "source_sums", ["source_name"],
                       lambda raw: engagement.source_sums(cleaning.clean_articles(raw)), F.lit(0), files_per_batch)
    return engagement.rank_source_means(engagement.means_from_sums(sums))


def stream_emotion_by_top(spark: SparkSession, source_path: str, run: StreamRun,
                          stop: StopWords, lexicon: LookupTable, classes: Sequence[str],
                          files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Mean emotion hits per matched article, top against other articles.

    The running state is one row of class hits per matched article, so a
    repeated record arriving later adds its hits to its article.
    """
    keys = ["news_id", "top_article", "interested"]

    def hits(raw: DataFrame) -> DataFrame:
        texts = emotion.article_text(cleaning.with_totals(cleaning.clean_articles(raw)))
        return emotion.article_class_counts(emotion.emotion_hits(texts, stop, lexicon), classes, keys)

    counts = keep_totals(spark, source_path, run, "article_hits", keys, hits,
                         F.floor(F.col("news_id") / ARTICLES_PER_PART), files_per_batch)
    return emotion.emotion_by_top(counts, classes)


def stream_title_bigram_counts(spark: SparkSession, source_path: str, run: StreamRun,
                               stop: StopWords, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Counts of interested-headline bigrams, maintained over the streamed feed."""
    return keep_totals(
        spark, source_path, run, "bigram_counts", ["ngram"],
        lambda raw: title_terms.bigram_counts(cleaning.with_totals(cleaning.clean_articles(raw)), stop),
        F.pmod(F.xxhash64("ngram"), F.lit(BIGRAM_PARTS)), files_per_batch)
