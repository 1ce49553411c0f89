"""Batch jobs that train and save per-product direction models and score ticks with them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.ml import metrics
from feedloom.ml.features import FEATURES, next_move_samples
from feedloom.ml.logistic import fit_per_key
from feedloom.ml.models import DirectionModels, save_models
from feedloom.ml.preparation import label_counts, stratified_split
from feedloom.operators.frames import parse_first_ticker
from feedloom.operators.ticks import (
    merge_segments,
    filter_by_product,
    filter_priced_ticks,
)
from feedloom.schemas import TICK_SCHEMA
from feedloom.sources.locations import Location, materialize
from feedloom.sources.topics import open_topic

# Minimum data needed for the train/test split to leave both labels in the training set.
_MIN_SAMPLES_CONDITION = "samples >= 6 AND up_samples BETWEEN 2 AND samples - 2"


@dataclass(frozen=True)
class TrainingResult:
    """Outputs of a training run."""

    # Each product's label distribution and whether it had enough data.
    census: DataFrame
    # The classification report for each product's holdout set.
    report: DataFrame
    # The saved scaling parameters and models, refitted on all samples, with their objective values.
    models: DataFrame


def materialize_samples(ticks: DataFrame) -> DataFrame:
    """Build labelled samples from priced ticks and materialize them for reuse in later passes."""
    samples = next_move_samples(ticks.select("seq", "product_id", "price"))
    return materialize(samples.select("seq", "product_id", *FEATURES, "label"))


def train_from_table(
    spark: SparkSession, ticks_path: str, model_path: str
) -> DataFrame:
    """Fit and save a model for every product in a tick table whose samples have both labels."""
    models = fit_per_key(materialize_samples(_read_stored_ticks(spark, ticks_path)))
    save_models(models, model_path)
    return models


def score_table(spark: SparkSession, ticks_path: str, model_path: str) -> DataFrame:
    """Load the saved models and predict the next price move for every tick in a tick table."""
    models = DirectionModels.load(spark, model_path)
    return models.predict(_read_stored_ticks(spark, ticks_path))


def train_from_topic(
    spark: SparkSession,
    topic: str,
    model_path: str,
    product: str | None = None,
    reports: str | None = None,
) -> TrainingResult:
    """Train on a ticker topic up to its latest offset, evaluate on a holdout set, refit and save.

    The per-product summary (``census``) and holdout report are returned and written in full under
    ``reports``, which defaults to ``<model_path>/reports/<version>``.
    """
    result = train_and_evaluate(read_topic_ticks(spark, topic, product))
    version = save_models(result.models, model_path)
    reports = reports or f"{model_path}/reports/{version}"
    result.census.write.parquet(f"{reports}/census")
    result.report.write.parquet(f"{reports}/holdout")
    return result


def read_topic_ticks(
    spark: SparkSession, topic: str, product: str | None = None
) -> DataFrame:
    """Read ticks from a topic's update frames up to its latest offset, materialized to avoid reparsing."""
    ticks = parse_first_ticker(open_topic(spark, topic).scan(), require_update=True)
    return merge_segments(
        materialize(
            filter_by_product(ticks, product).select(
                "segment", "seq", "product_id", "price"
            )
        )
    )


def train_and_evaluate(ticks: DataFrame) -> TrainingResult:
    """For each product, evaluate a model on a 20% holdout set and fit a final model on all samples."""
    samples = materialize_samples(ticks)
    split = (
        stratified_split(samples)
        .where(_MIN_SAMPLES_CONDITION)
        .select(*samples.columns, "is_test")
    )
    split = materialize(split)
    # Fit each product's evaluation model and final model together.
    model_roles = F.expr(
        "explode(IF(is_test, array('final'), array('final', 'evaluated')))"
    )
    fitted_models = materialize(
        fit_per_key(split.withColumn("use", model_roles), ["product_id", "use"])
    )
    scored = DirectionModels(fitted_models.where("use = 'evaluated'")).score(
        split.where("is_test")
    )
    counts = metrics.confusion_counts(
        scored, F.col("label") == 1, F.col("prediction") == "UP"
    )
    return TrainingResult(
        census=census(ticks, samples),
        report=metrics.classification_report(counts),
        models=fitted_models.where("use = 'final'").drop("use"),
    )


def census(ticks: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each product's tick and sample counts, ``up_share`` and ``has_enough_data`` flag."""
    tick_counts = ticks.groupBy("product_id").agg(F.count("*").alias("ticks"))
    counts = tick_counts.join(label_counts(samples), "product_id", "left").fillna(0)
    return counts.selectExpr(
        "*",
        "try_divide(up_samples, samples) AS up_share",
        f"{_MIN_SAMPLES_CONDITION} AS has_enough_data",
    )


def _read_stored_ticks(spark: SparkSession, path: str) -> DataFrame:
    return filter_priced_ticks(
        Location(spark, path).require("tick table").read(TICK_SCHEMA)
    ).drop("ts")
