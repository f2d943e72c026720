"""Models of engagement: what predicts a top article, and which texts draw readers.

Both fit with Spark ML, which distributes each optimisation pass as an
aggregation over the data; only the fitted coefficients (a handful of
numbers) come back to the driver.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.plans.cleaning import INTERESTED
from newsgauge.operators.partitioning import spread_rows
from newsgauge.operators.text import words_of_texts
from newsgauge.schema import COMMENT_COUNT, REACTIONS, SHARES
from newsgauge.session import work_dir
from newsgauge.sources.word_lists import StopWords

LOGIT_TERMS = {"log_reactions": REACTIONS, "log_comments": COMMENT_COUNT, "log_shares": SHARES}

# Where the classes are separated the likelihood has no maximum: it flattens out
# along some direction, and the standard error there grows without bound.
FLAT = 1e3


def top_article_logit(clean: DataFrame, max_iter: int = 50, tol: float = 1e-10) -> DataFrame:
    """Maximum-likelihood logistic regression of the top flag on log engagement.

    Features are ``log10(1 + count)`` of reactions, comments and shares, plus
    an intercept; there is no penalty.  Fitting is iteratively reweighted
    least squares.  When the classes are separable the maximum does not
    exist and every coefficient is null.
    """
    rows = clean.where(F.col("top_article").isNotNull()
                       & F.col(REACTIONS).isNotNull() & F.col(COMMENT_COUNT).isNotNull()
                       & F.col(SHARES).isNotNull())
    data = rows.select(
        F.when(F.col("top_article") == "Yes", 1.0).otherwise(0.0).alias("label"),
        *[F.log10(F.col(c) + 1).alias(t) for t, c in LOGIT_TERMS.items()])
    # On a common scale a standard error means the same for every term.
    scale = data.agg(*[f(t).alias(f"{t}_{name}") for t in LOGIT_TERMS
                       for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]).first()
    means = [scale[f"{t}_mean"] or 0.0 for t in LOGIT_TERMS]
    sds = [scale[f"{t}_sd"] or 1.0 for t in LOGIT_TERMS]
    data = data.select("label", *[((F.col(t) - m) / s).alias(t)
                                  for t, m, s in zip(LOGIT_TERMS, means, sds, strict=True)])
    assembled = VectorAssembler(inputCols=list(LOGIT_TERMS), outputCol="features").transform(data)
    spark = clean.sparkSession
    terms = ["intercept", *LOGIT_TERMS]
    coefs: list[float | None] = [None] * len(terms)
    try:
        model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=max_iter,
                                            tol=tol, regParam=0.0).fit(assembled)
        slopes = [c / s for c, s in zip(model.coefficients.toArray().tolist(), sds, strict=True)]
        errors = model.summary.coefficientStandardErrors
        if all(math.isfinite(e) and e < FLAT for e in errors):
            coefs = [model.intercept - sum(c * m for c, m in zip(slopes, means, strict=True)), *slopes]
    except Exception as exc:
        if "singular" not in str(exc).lower() and "converge" not in str(exc).lower():
            raise
    return spark.createDataFrame(list(zip(terms, coefs)), "term string, coefficient double")


def interest_text_classifier(totals: DataFrame, stop: StopWords, test_share: int = 5,
                             features: int = 1 << 16, max_iter: int = 20,
                             reg: float = 1.0) -> DataFrame:
    """Learn which headline and body words draw engagement; score every article.

    Each clean article's headline and body are tokenized in the JVM, stop
    words removed, and turned into hashed TF-IDF features.  A logistic
    regression is trained on the labelled articles outside the held-out
    share (every ``test_share``-th bucket of the article id, so repeated
    records stay together) and scores every article.  Returns ``news_id,
    interested, split, probability, prediction`` with the probability of
    ``'Yes'``.  The ridge penalty ``reg`` keeps the many word features from
    overfitting.
    """
    work_dir(totals.sparkSession)
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit("")))
    split = F.when(F.col(INTERESTED).isNull(), F.lit("unlabelled")).when(
        F.pmod(F.xxhash64("news_id"), F.lit(test_share)) == 0, F.lit("test")).otherwise(F.lit("train"))
    data = spread_rows(totals.select(
        "news_id", INTERESTED, split.alias("split"),
        F.when(F.col(INTERESTED) == "Yes", 1.0).otherwise(0.0).alias("label"), text.alias("text")))
    data = words_of_texts(data, "text", ["news_id", INTERESTED, "split", "label"], stop)
    featurize = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]).fit(data)
    # The solver passes over the feature vectors many times; computing them
    # once into the shared checkpoint folder keeps each pass a plain read.
    featured = featurize.transform(data).select(
        "news_id", INTERESTED, "split", "label", "features").checkpoint(eager=True)
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                               elasticNetParam=0.0, maxIter=max_iter).fit(
        featured.where(F.col("split") == "train"))
    scored = model.transform(featured)
    return scored.select(
        "news_id", INTERESTED, "split",
        vector_to_array("probability")[1].alias("probability"),
        F.when(F.col("prediction") == 1.0, F.lit("Yes")).otherwise(F.lit("No")).alias("prediction"))


def held_out_accuracy(scored: DataFrame) -> DataFrame:
    """Accuracy of the classifier on the held-out articles, with the majority rate."""
    test = scored.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("articles"),
        F.avg((F.col("prediction") == F.col(INTERESTED)).cast("double")).alias("accuracy"),
        F.greatest(F.avg((F.col(INTERESTED) == "Yes").cast("double")),
                   F.avg((F.col(INTERESTED) == "No").cast("double"))).alias("majority_rate"))
