"""Engagement analyses: which publishers and which articles draw readers.

All functions take the clean article table (see
:func:`newsgauge.plans.cleaning.clean_articles`) or that table with totals
(:func:`newsgauge.plans.cleaning.with_totals`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsgauge.functions.columns import log10_positive, trimmed
from newsgauge.functions.distributions import t_critical
from newsgauge.operators.quantiles import box_stats, box_stats_from_counts, quantile_summary
from newsgauge.operators.relational import rows_at_max
from newsgauge.operators.reshape import unpivot
from newsgauge.operators.statistics import (correlation_matrix, kde_density, log_grid_counts,
                                            welch_t_test)
from newsgauge.plans.cleaning import (CLEAN_ARTICLES_SQL, INTERESTED, TOTAL, TOTALS_SQL,
                                      without_junk)
from newsgauge.schema import (COMMENT_COUNT, EXCLUDED_SOURCE, JUNK_SOURCE, MEASURE_PAIRS,
                              MEASURES, RAW_COUNTS, REACTIONS, SHARES)

# Output names of the per-publisher means, in report order.
SOURCE_MEANS = {"average_reaction_count": REACTIONS,
                "average_comment_count": COMMENT_COUNT,
                "average_share_count": SHARES}

# Labels of the measures in the top-versus-other gap report.
GAP_CATEGORIES = {"Comment": COMMENT_COUNT, "Reaction": REACTIONS, "Share": SHARES}

# Measures in long form, named by their columns.
LONG_MEASURES = [REACTIONS, COMMENT_COUNT, SHARES]


def source_engagement(clean: DataFrame) -> DataFrame:
    """Mean reactions, comments and shares per publisher, in long form.

    ``sum`` adds the three means; ``level_rank`` orders publishers by
    ascending ``sum`` (unknown first, ties by name).  The ranking window runs
    over one row per publisher, after the aggregation.
    """
    means = clean.groupBy("source_name").agg(
        *[F.avg(c).alias(name) for name, c in SOURCE_MEANS.items()])
    return rank_source_means(means)


def strict_source_engagement(clean: DataFrame) -> DataFrame:
    """Mean and maximum per publisher and measure, null as soon as one value is missing."""
    rows = []
    for c in LONG_MEASURES:
        missing = F.count_if(F.col(c).isNull())
        rows.append(F.struct(
            F.lit(c).alias("category"), missing.alias("missing"),
            F.when(missing == 0, F.avg(c)).alias("average"),
            F.when(missing == 0, F.max(c)).cast("long").alias("maximum")))
    return clean.groupBy("source_name").agg(F.array(*rows).alias("rows")).select("source_name", F.inline("rows"))


def sources_by_median_engagement(totals: DataFrame) -> DataFrame:
    """Publishers in ascending order of their median total engagement, unknown medians first."""
    counts = totals.groupBy("source_name").agg(F.count("total_engagements").alias("n"))
    medians = quantile_summary(totals, ["source_name"], "total_engagements", {"median": 0.5})
    return counts.join(medians.select("source_name", "median"), "source_name", "left").withColumn(
        "level_rank", F.row_number().over(Window.orderBy("median", "source_name")))


def source_sums(clean: DataFrame) -> DataFrame:
    """Per publisher, the sum and non-null count of each averaged measure.

    These add up across parts of the feed, so a stream can keep them as
    running state and divide at the end.
    """
    aggs = []
    for name, c in SOURCE_MEANS.items():
        aggs += [F.sum(c).alias(f"{name}_sum"), F.count(c).alias(f"{name}_n")]
    return clean.groupBy("source_name").agg(*aggs)


def means_from_sums(sums: DataFrame) -> DataFrame:
    """Per-publisher means from :func:`source_sums` (null with no value)."""
    return sums.select("source_name", *[
        F.when(F.col(f"{name}_n") > 0, F.col(f"{name}_sum") / F.col(f"{name}_n")).alias(name)
        for name in SOURCE_MEANS])


def rank_source_means(means: DataFrame) -> DataFrame:
    """Add ``sum`` and ``level_rank`` to per-publisher means; return long form."""
    total = None
    for name in SOURCE_MEANS:
        total = F.col(name) if total is None else total + F.col(name)
    ranked = means.withColumn("sum", total).withColumn(
        "level_rank",
        F.row_number().over(Window.orderBy(F.col("sum").asc_nulls_first(), "source_name")))
    return unpivot(ranked, ["source_name", "sum", "level_rank"], list(SOURCE_MEANS),
                   "category", "count")


def source_engagement_sum_over_n(clean: DataFrame) -> DataFrame:
    """Per publisher, each measure's sum over its row count (missing = 0)."""
    rows = F.count(F.lit(1))
    out = clean.groupBy("source_name").agg(
        rows.alias("rows"),
        *[(F.coalesce(F.sum(c), F.lit(0)) / rows).alias(name)
          for name, c in {"reactions": REACTIONS, "comments": COMMENT_COUNT,
                          "shares": SHARES}.items()])
    return out.withColumn("sum", F.col("reactions") + F.col("comments") + F.col("shares"))


def silent_top_articles(raw: DataFrame, junk: str = JUNK_SOURCE) -> DataFrame:
    """Per publisher, top articles whose four counts are all exactly 0."""
    silent = None
    for c in RAW_COUNTS:
        term = F.col(c) == 0
        silent = term if silent is None else silent & term
    return (without_junk(raw, junk).where((F.col("top_article") == 1) & silent)
            .groupBy(trimmed("source_name").alias("source_name"))
            .agg(F.count(F.lit(1)).alias("n")))


def measures_long(clean: DataFrame, ids=("news_id", "top_article")) -> DataFrame:
    """The three measures as rows: ``ids, category, count``; missing kept."""
    return unpivot(clean.select(*ids, *LONG_MEASURES), list(ids), LONG_MEASURES,
                   "category", "count")


def log10_summary(clean: DataFrame) -> DataFrame:
    """Per measure: counts kept (above 0), dropped (0 or missing), sum of log10."""
    long = measures_long(clean)
    return long.groupBy("category").agg(
        F.count_if(F.col("count") > 0).alias("n_kept"),
        F.count_if(F.col("count").isNull() | (F.col("count") <= 0)).alias("n_dropped"),
        F.sum(log10_positive("count")).alias("sum_log"))


def engagement_box_by_top(clean: DataFrame) -> DataFrame:
    """Box statistics of log10 counts per measure and top flag.

    Zero and missing counts cannot be logged; they are dropped and counted in
    ``n_dropped``.
    """
    long = measures_long(clean.where(F.col("top_article").isNotNull()), ids=("top_article",))
    logged = long.select("category", "top_article", log10_positive("count").alias("value"))
    keys = ["category", "top_article"]
    # One pass counts each distinct log value, the dropped ones under null.
    counts = logged.groupBy(*keys, "value").agg(F.count(F.lit(1)).alias("_c"))
    boxes = box_stats_from_counts(counts, keys, "value")
    return boxes.select(*keys, F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                        F.col("n_null").alias("n_dropped"), "lower", "q1", "median", "q3",
                        "upper", "n_outliers")


def top_article_t_tests(clean: DataFrame, conf: float = 0.99) -> DataFrame:
    """Welch tests of top minus other articles for each measure."""
    return welch_t_test(clean, "top_article", "Yes", "No", MEASURES, conf=conf)


def welch_tests_by_source(clean: DataFrame, conf: float = 0.99) -> DataFrame:
    """Welch tests of top minus other articles per publisher and measure."""
    return welch_t_test(clean, "top_article", "Yes", "No", MEASURES, by=["source_name"],
                        conf=conf)


def top_effect_within_source(totals: DataFrame, conf: float = 0.99) -> DataFrame:
    """How much more engagement top articles get than others of the same publisher.

    Least squares of log10(1 + total) on the top flag with an intercept for
    each publisher, as one row with the effect, its standard error and
    interval.  Counts, means and squares per publisher are all it takes.
    An article counts once however often it is recorded.
    """
    rows = (totals.where(F.col("top_article").isNotNull() & F.col(TOTAL).isNotNull())
            .select("news_id", "source_name", F.col("top_article") == "Yes", F.log10(F.col(TOTAL) + 1.0))
            .toDF("news_id", "source_name", "top", "y").dropDuplicates(["news_id"]))
    squares = lambda y: F.coalesce(F.var_pop(y) * F.count(y), F.lit(0.0))
    top, other = F.when(F.col("top"), F.col("y")), F.when(~F.col("top"), F.col("y"))
    sources = rows.groupBy("source_name").agg(
        F.count("y").alias("n"), (F.avg(top) - F.avg(other)).alias("gap"),
        (F.count(top) * F.count(other) / F.count("y")).alias("weight"),
        (squares(top) + squares(other)).alias("within"))
    fit = sources.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("sources"),
        F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("gap")).alias("gaps"),
        F.sum(F.col("weight") * F.col("gap") * F.col("gap")).alias("squared_gaps"),
        F.sum("within").alias("within"))
    fit = fit.select(
        "n", F.try_divide("gaps", "weight").alias("effect"), "weight",
        F.when(F.col("weight") > 0, F.col("n") - F.col("sources") - 1).alias("df"),
        (F.col("within") + F.col("squared_gaps")).alias("squares"))
    left = F.greatest(F.lit(0.0), F.col("squares") - F.col("effect") * F.col("effect") * F.col("weight"))
    fit = fit.withColumn("standard_error", F.when(F.col("df") >= 1, F.sqrt(
        F.try_divide(F.try_divide(left, "df"), "weight"))))
    margin = t_critical(F.col("df"), conf) * F.col("standard_error")
    return fit.select("n", "effect", "standard_error", "df", (F.col("effect") - margin).alias("ci_low"),
                      (F.col("effect") + margin).alias("ci_high"))


def max_engagement_gap(clean: DataFrame, excluded: str = EXCLUDED_SOURCE) -> DataFrame:
    """Per publisher and measure: best top article minus best other article."""
    rows = clean.where(F.col("top_article").isNotNull() & (F.col("source_name") != excluded))
    is_yes = F.col("top_article") == "Yes"
    is_no = F.col("top_article") == "No"
    aggs = []
    for label, c in GAP_CATEGORIES.items():
        aggs += [F.max(F.when(is_yes, F.col(c))).alias(f"{label}_yes"),
                 F.max(F.when(is_no, F.col(c))).alias(f"{label}_no")]
    wide = rows.groupBy("source_name").agg(*aggs)
    cells = [F.struct(F.lit(label).alias("category"), F.col(f"{label}_yes").alias("Yes"),
                      F.col(f"{label}_no").alias("No")) for label in GAP_CATEGORIES]
    return (wide.select("source_name", F.explode(F.array(*cells)).alias("_g"))
            .select("source_name", "_g.category", "_g.Yes", "_g.No",
                    (F.col("_g.Yes") - F.col("_g.No")).alias("difference")))


def most_reacted_article(clean: DataFrame, source: str) -> DataFrame:
    """A publisher's articles holding the whole feed's largest reaction count."""
    return (rows_at_max(clean, REACTIONS).where(F.col("source_name") == source)
            .select("news_id", "description", "url"))


def engagement_correlation(clean: DataFrame) -> DataFrame:
    """Pearson correlations of the measures, overall and per top flag."""
    return correlation_matrix(clean, MEASURE_PAIRS, "top_article")


def engagement_density(clean: DataFrame, points: int = 512) -> DataFrame:
    """Kernel density of log10 counts per measure and top flag."""
    long = measures_long(clean.where(F.col("top_article").isNotNull()), ids=("top_article",))
    logged = long.select("category", "top_article", log10_positive("count").alias("value"))
    return kde_density(logged, ["category", "top_article"], "value", points)


def engagement_pair_bins(clean: DataFrame, width: float = 0.1) -> DataFrame:
    """Articles per cell of a log-log grid, per measure pair and top flag."""
    return log_grid_counts(clean.where(F.col("top_article").isNotNull()), MEASURE_PAIRS,
                           "top_article", width)


def total_engagement_summary(totals: DataFrame) -> DataFrame:
    """Minimum, quartiles, mean and maximum of total engagement (one row)."""
    summary = quantile_summary(totals, [], TOTAL)
    # A global aggregate over the (0 or 1 row) summary always yields one row.
    return summary.agg(
        F.max(F.col("min").cast("double")).alias("min"), F.max("q1").alias("q1"),
        F.max("median").alias("median"),
        F.max(F.col("total") / F.col("n")).alias("mean"), F.max("q3").alias("q3"),
        F.max(F.col("max").cast("double")).alias("max"))


def interested_counts(totals: DataFrame) -> DataFrame:
    """Articles per interest label; unknown labels are not counted."""
    return (totals.where(F.col(INTERESTED).isNotNull()).groupBy(INTERESTED)
            .agg(F.count(F.lit(1)).alias("n")))


def interest_by_source(totals: DataFrame) -> DataFrame:
    """Per publisher: articles labelled interested, not interested, and the share."""
    yes = F.count_if(F.col(INTERESTED) == "Yes")
    no = F.count_if(F.col(INTERESTED) == "No")
    return (totals.groupBy("source_name").agg(yes.alias("yes"), no.alias("no"))
            .withColumn("share_yes", F.try_divide(F.col("yes"), F.col("yes") + F.col("no"))))


def count_by_source_flag(clean: DataFrame) -> DataFrame:
    """Articles per publisher and top flag."""
    return clean.groupBy("source_name", "top_article").agg(F.count(F.lit(1)).alias("n"))


def box_stats_total_by_source(totals: DataFrame) -> DataFrame:
    """Box statistics of total engagement per publisher."""
    return box_stats(totals, ["source_name"], TOTAL).select(
        "source_name", "n", "lower", "q1", "median", "q3", "upper", "n_outliers")


def approx_total_engagement_quantiles(totals: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of total engagement per publisher.

    Each quartile is an actual total whose rank is within ``1 / accuracy`` of
    the exact rank; the sketch has a fixed size whatever the feed's size.
    """
    pct = F.percentile_approx(TOTAL, [0.25, 0.5, 0.75], accuracy)
    return (totals.where(F.col(TOTAL).isNotNull()).groupBy("source_name")
            .agg(F.count(TOTAL).alias("n"), pct.alias("_q"))
            .select("source_name", "n", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")))


def approx_distinct_authors_per_source(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct bylines per publisher (HyperLogLog++)."""
    return (clean.where(F.col("author").isNotNull()).groupBy("source_name")
            .agg(F.approx_count_distinct(trimmed("author"), rsd).alias("authors")))



# --- SQL statements of the same results, for DuckDB over the raw tables ------

SOURCE_ENGAGEMENT_SQL = f"""
WITH m AS (
  SELECT source_name, avg(engagement_reaction_count) AS average_reaction_count,
         avg(comment_count) AS average_comment_count,
         avg(engagement_share_count) AS average_share_count
  FROM ({CLEAN_ARTICLES_SQL}) GROUP BY source_name),
r AS (
  SELECT *, average_reaction_count + average_comment_count + average_share_count AS "sum"
  FROM m),
k AS (
  SELECT *, CAST(row_number() OVER (ORDER BY "sum" ASC NULLS FIRST, source_name) AS INTEGER)
            AS level_rank FROM r)
SELECT source_name, "sum", level_rank, category, "count"
FROM k UNPIVOT INCLUDE NULLS ("count" FOR category IN
     (average_reaction_count, average_comment_count, average_share_count))
"""

SOURCE_ENGAGEMENT_SUM_OVER_N_SQL = f"""
SELECT source_name, rows, reactions, comments, shares, reactions + comments + shares AS "sum"
FROM (SELECT source_name, count(*) AS rows,
             coalesce(sum(engagement_reaction_count), 0) / count(*) AS reactions,
             coalesce(sum(comment_count), 0) / count(*) AS comments,
             coalesce(sum(engagement_share_count), 0) / count(*) AS shares
      FROM ({CLEAN_ARTICLES_SQL}) GROUP BY source_name)
"""

SILENT_TOP_ARTICLES_SQL = """
SELECT trim(source_name) AS source_name, count(*) AS n FROM articles
WHERE trim(source_name) <> '917.0' AND top_article = 1 AND engagement_reaction_count = 0
  AND engagement_comment_count = 0 AND engagement_share_count = 0
  AND engagement_comment_plugin_count = 0
GROUP BY 1
"""

COUNT_BY_SOURCE_FLAG_SQL = f"""
SELECT source_name, top_article, count(*) AS n FROM ({CLEAN_ARTICLES_SQL}) GROUP BY ALL
"""

_LONG_MEASURES_SQL = f"""
SELECT news_id, top_article, category, "count"
FROM (SELECT news_id, top_article, engagement_reaction_count, comment_count,
             engagement_share_count FROM ({CLEAN_ARTICLES_SQL}))
UNPIVOT INCLUDE NULLS ("count" FOR category IN
        (engagement_reaction_count, comment_count, engagement_share_count))
"""

UNPIVOT_MEASURES_SQL = _LONG_MEASURES_SQL

LOG10_POSITIVE_SQL = f"""
SELECT category, count(*) FILTER (WHERE "count" > 0) AS n_kept,
       count(*) FILTER (WHERE "count" IS NULL OR "count" <= 0) AS n_dropped,
       sum(log10("count")) FILTER (WHERE "count" > 0) AS sum_log
FROM ({_LONG_MEASURES_SQL}) GROUP BY category
"""

INTERESTED_COUNTS_SQL = f"""
SELECT interested, count(*) AS n FROM ({TOTALS_SQL}) WHERE interested IS NOT NULL GROUP BY 1
"""

INTEREST_BY_SOURCE_SQL = f"""
SELECT source_name, yes, no,
       CASE WHEN yes + no > 0 THEN yes / (yes + no) END AS share_yes
FROM (SELECT source_name, count(*) FILTER (WHERE interested = 'Yes') AS yes,
             count(*) FILTER (WHERE interested = 'No') AS no
      FROM ({TOTALS_SQL}) GROUP BY source_name)
"""

MAX_ENGAGEMENT_GAP_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ARTICLES_SQL})
           WHERE top_article IS NOT NULL AND source_name <> 'Tallis Sports'),
long AS (
  SELECT source_name, top_article, 'Comment' AS category, comment_count AS v FROM c
  UNION ALL SELECT source_name, top_article, 'Reaction', engagement_reaction_count FROM c
  UNION ALL SELECT source_name, top_article, 'Share', engagement_share_count FROM c)
SELECT source_name, category, max(v) FILTER (WHERE top_article = 'Yes') AS "Yes",
       max(v) FILTER (WHERE top_article = 'No') AS "No",
       max(v) FILTER (WHERE top_article = 'Yes') - max(v) FILTER (WHERE top_article = 'No')
         AS difference
FROM long GROUP BY source_name, category
"""

MOST_REACTED_ARTICLE_SQL = f"""
WITH c AS ({CLEAN_ARTICLES_SQL})
SELECT news_id, description, url FROM c
WHERE source_name = 'Meridian Daily'
  AND engagement_reaction_count = (SELECT max(engagement_reaction_count) FROM c)
"""

TOTAL_ENGAGEMENT_SUMMARY_SQL = f"""
SELECT CAST(min(total_engagements) AS DOUBLE) AS min,
       quantile_cont(total_engagements, 0.25) AS q1,
       quantile_cont(total_engagements, 0.5) AS median,
       avg(total_engagements) AS mean,
       quantile_cont(total_engagements, 0.75) AS q3,
       CAST(max(total_engagements) AS DOUBLE) AS max
FROM ({TOTALS_SQL})
"""


def box_stats_sql(values_sql: str, keys: str) -> str:
    """Box statistics of column ``x`` per ``keys`` of a values query."""
    join = " AND ".join(f"v.{k} = q.{k}" for k in keys.split(", "))
    qkeys = ", ".join(f"q.{k}" for k in keys.split(", "))
    return f"""
WITH v AS (SELECT {keys}, CAST(x AS DOUBLE) AS x FROM ({values_sql}) WHERE x IS NOT NULL),
q AS (SELECT {keys}, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
             quantile_cont(x, 0.75) AS q3 FROM v GROUP BY {keys})
SELECT {qkeys}, q.n,
       min(v.x) FILTER (WHERE v.x >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower, q.q1, q.median, q.q3,
       max(v.x) FILTER (WHERE v.x <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper,
       count(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM v JOIN q ON {join}
GROUP BY {qkeys}, q.n, q.q1, q.median, q.q3
"""


BOX_STATS_TOTAL_BY_SOURCE_SQL = box_stats_sql(
    f"SELECT source_name, total_engagements AS x FROM ({TOTALS_SQL})", "source_name")

ENGAGEMENT_BOX_BY_TOP_SQL = f"""
WITH l AS (SELECT category, top_article,
                  CASE WHEN "count" > 0 THEN log10("count") END AS x
           FROM ({_LONG_MEASURES_SQL}) WHERE top_article IS NOT NULL),
s AS (SELECT category, top_article, count(x) AS n, count(*) FILTER (WHERE x IS NULL) AS n_dropped
      FROM l GROUP BY ALL),
b AS ({box_stats_sql("SELECT category, top_article, x FROM l", "category, top_article")})
SELECT s.category, s.top_article, s.n, s.n_dropped, b.lower, b.q1, b.median, b.q3, b.upper,
       b.n_outliers
FROM s LEFT JOIN b ON s.category = b.category AND s.top_article = b.top_article
"""

ENGAGEMENT_PAIR_BINS_SQL = f"""
WITH c AS (SELECT * FROM ({CLEAN_ARTICLES_SQL}) WHERE top_article IS NOT NULL),
p AS (
  SELECT top_article, 'engagement_reaction_count' AS x, 'comment_count' AS y,
         engagement_reaction_count AS xv, comment_count AS yv FROM c
  UNION ALL SELECT top_article, 'engagement_reaction_count', 'engagement_share_count',
         engagement_reaction_count, engagement_share_count FROM c
  UNION ALL SELECT top_article, 'comment_count', 'engagement_share_count',
         comment_count, engagement_share_count FROM c)
SELECT top_article, x, y, CAST(floor(log10(xv) / 0.1) AS BIGINT) AS x_bin,
       CAST(floor(log10(yv) / 0.1) AS BIGINT) AS y_bin, count(*) AS n
FROM p WHERE xv > 0 AND yv > 0 GROUP BY ALL
"""

APPROX_DISTINCT_AUTHORS_EXACT_SQL = f"""
SELECT source_name, count(DISTINCT trim(author)) AS authors
FROM ({CLEAN_ARTICLES_SQL}) WHERE author IS NOT NULL GROUP BY source_name
"""

ENGAGEMENT_DENSITY_SQL = f"""
WITH l AS (SELECT category, top_article, log10("count") AS v FROM ({_LONG_MEASURES_SQL})
           WHERE top_article IS NOT NULL AND "count" > 0),
s AS (SELECT category, top_article, count(*) AS n, min(v) AS mn, max(v) AS mx,
             stddev_samp(v) AS sd,
             quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
      FROM l GROUP BY ALL HAVING count(*) >= 2),
b AS (SELECT *, 0.9 * CASE WHEN least(sd, iqr / 1.34) > 0 THEN least(sd, iqr / 1.34)
                           WHEN sd > 0 THEN sd WHEN abs(mn) > 0 THEN abs(mn) ELSE 1 END
                    * pow(n, -0.2) AS h FROM s),
g AS (SELECT b.*, p.point, mn + p.point * (mx - mn) / 511 AS x
      FROM b CROSS JOIN (SELECT CAST(range AS INTEGER) AS point FROM range(512)) p)
SELECT g.category, g.top_article, g.point, g.x,
       sum(exp(-0.5 * pow((g.x - l.v) / g.h, 2))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN l ON g.category = l.category AND g.top_article = l.top_article
GROUP BY g.category, g.top_article, g.point, g.x, g.n, g.h
"""
