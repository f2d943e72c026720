"""Forecasting which new articles will draw engagement, from the wording of older ones."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgauge.operators.partitioning import spread_rows
from newsgauge.operators.text import words_of_texts
from newsgauge.plans.cleaning import INTERESTED
from newsgauge.sources.word_lists import StopWords

CUTOFF = dt.datetime(2019, 10, 21, tzinfo=dt.timezone.utc)


def _wording(articles: DataFrame, stop: StopWords, keep: str) -> DataFrame:
    """Lower-case words of headline and body, stop words removed."""
    text = F.concat_ws(" ", "title", "content")
    return words_of_texts(spread_rows(articles.select(keep, text.alias("text"))), "text", [keep], stop)


def fit_interest_model(articles: DataFrame, stop: StopWords, features: int = 1 << 16,
                       penalty: float = 0.01) -> PipelineModel:
    """Learn how an article's words relate to its label; rows without a label teach nothing.

    Words are hashed into ``features`` columns and weighted by rarity.  The model keeps
    weights only, no texts, so it can be saved and applied to later deliveries.
    """
    known = articles.where(F.col(INTERESTED).isNotNull()).withColumn(
        "label", F.when(F.col(INTERESTED) == "Yes", 1.0).otherwise(0.0))
    # The solver passes over the words many times.
    rows = _wording(known, stop, "label").checkpoint()
    return Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="counts", numFeatures=features, binary=True),
        IDF(inputCol="counts", outputCol="weighted", minDocFreq=2),
        Normalizer(inputCol="weighted", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=penalty, maxIter=50),
    ]).fit(rows)


def forecast_interest(model: PipelineModel, articles: DataFrame, stop: StopWords) -> DataFrame:
    """``news_id, probability, forecast`` of every article, from its wording alone."""
    scored = model.transform(_wording(articles, stop, "news_id"))
    probability = vector_to_array("probability")[1]
    return scored.select("news_id", probability.alias("probability"),
                         F.when(probability > 0.5, "Yes").otherwise("No").alias("forecast"))


def forecast_quality(forecasts: DataFrame, totals: DataFrame) -> DataFrame:
    """How often forecasts were right, beside the share of the commoner label.

    Only articles whose label has become known count.
    """
    known = totals.where(F.col(INTERESTED).isNotNull()).select("news_id", INTERESTED).dropDuplicates(["news_id"])
    yes = F.avg((F.col(INTERESTED) == "Yes").cast("double"))
    return forecasts.join(known, "news_id").agg(
        F.count("*").alias("articles"), F.avg((F.col("forecast") == F.col(INTERESTED)).cast("double")).alias("right"),
        F.greatest(yes, 1 - yes).alias("commoner_label"))
