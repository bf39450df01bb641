"""Churn risk: a logistic regression on past states of the contracts, scoring active ones.

Features are the product group (one-hot, unseen groups kept in their own slot), the
monthly premium and the tenure in days. The model learns from contracts as they stood on
several past days: all contracts in force on such a day, with their tenure then, and
whether they churned within the following months. Scores thus are the probability to
churn within the same span from ``as_of`` on. Training and scoring are Spark ML
pipelines, so both run as distributed jobs over the staged contracts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.config import DEFAULT_CONFIG, ReportingConfig
from premia.functions import dates as D

FEATURE_COLUMNS = ("product_group", "premium", "tenure_days")
#: How far ahead churn is predicted, and how many such spans before ``as_of`` teach it.
SPAN_DAYS = 180
PAST_SPANS = 4


def _features(day: Column) -> list[Column]:
    """Model inputs of a staged contract on ``day``; a missing group is its own category."""
    return [
        F.col("user_id"),
        F.coalesce(F.col("product_group"), F.lit("(none)")).alias("product_group"),
        F.col("premium").cast("double").alias("premium"),
        F.greatest(F.datediff(day, D.utc_date(F.col("started_at"))), F.lit(0)).cast("double").alias("tenure_days"),
    ]


def active_contracts(staged: DataFrame, as_of: dt.date) -> DataFrame:
    """Features of every active contract on ``as_of``."""
    return staged.where("is_active").select(*_features(F.lit(as_of)))


def past_contracts(staged: DataFrame, days: Sequence[dt.date], span_days: int = SPAN_DAYS) -> DataFrame:
    """Features of the contracts in force on each of ``days``, and whether they churned in the span after it."""
    day, end = F.col("seen_on"), D.utc_date(F.col("churned_at"))
    seen = staged.withColumn("seen_on", F.explode(F.array(*map(F.lit, days))))
    in_force = seen.where((D.utc_date(F.col("started_at")) <= day) & (end.isNull() | (end > day)))
    churned = F.coalesce(end <= F.date_add(day, span_days), F.lit(False))
    return in_force.select(*_features(day), "seen_on", churned.cast("double").alias("label"))


def training_days(as_of: dt.date, span_days: int = SPAN_DAYS, spans: int = PAST_SPANS) -> list[dt.date]:
    """The starts of the last whole spans before ``as_of``, latest first."""
    return [as_of - dt.timedelta(days=span_days * k) for k in range(1, spans + 1)]


def churn_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="product_group", outputCol="group_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["group_index"], outputCols=["group_vector"], handleInvalid="keep"),
        VectorAssembler(inputCols=["premium", "tenure_days"], outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["group_vector", "numeric_scaled"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", family="binomial", regParam=reg_param, maxIter=50),
    ])


def score_contracts(model: PipelineModel, contracts: DataFrame) -> DataFrame:
    """Churn probability per row of contract features."""
    scored = model.transform(contracts)
    return scored.select(
        "user_id", "product_group", "premium", "tenure_days",
        vector_to_array("probability")[1].alias("churn_probability"),
    )


def churn_risk_scores(staged: DataFrame, cfg: ReportingConfig = DEFAULT_CONFIG, reg_param: float = 0.01) -> DataFrame:
    """Each active contract with its estimated probability of churning within SPAN_DAYS of ``as_of``."""
    model = churn_pipeline(reg_param).fit(past_contracts(staged, training_days(cfg.as_of)))
    return score_contracts(model, active_contracts(staged, cfg.as_of))
