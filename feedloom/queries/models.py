"""Queries that train, evaluate and serve price direction models on stored and streaming ticks."""

from pyspark.sql import DataFrame, SparkSession

from feedloom.ml import features, logistic, perceptron, training
from feedloom.ml.models import DirectionModels
from feedloom.operators.messages import parse_json_messages
from feedloom.operators.ticks import build_hopping_windows, number_ticks
from feedloom.queries.inputs import read_priced_ticks, read_timestamped_ticks
from feedloom.queries.workspace import Workspace
from feedloom.sources.tables import table_path
from feedloom.streaming import learning


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a single logistic regression model on samples pooled across all products."""
    model = logistic.fit_pooled(
        training.materialize_samples(read_priced_ticks(spark, data_dir))
    )
    weight_exprs = (f"coefficients[{i}] AS w{i + 1}" for i in range(features.LAGS))
    return model.selectExpr(
        "samples", "up_samples", *weight_exprs, "intercept", "objective"
    )


def train_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the ticker topic and return each product's saved model and holdout metrics."""
    model_path = Workspace(spark) / "models"
    result = training.train_from_topic(
        spark, table_path(data_dir, "ticker_frames"), model_path
    )
    macro_metrics = result.report.where("report_row = 'macro avg'")
    fit_stats = result.models.select("product_id", "samples", "up_samples", "objective")
    saved_models = DirectionModels.load(spark, model_path).table
    return (
        fit_stats.join(macro_metrics, "product_id")
        .join(saved_models, "product_id")
        .selectExpr(
            "product_id",
            "samples",
            "up_samples",
            "support AS test_samples",
            "accuracy",
            "f1 AS macro_f1",
            "coefficients",
            "intercept",
            "objective",
        )
    )


def holdout_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics for each product's model on its holdout set."""
    return training.train_and_evaluate(_read_update_ticks(spark, data_dir)).report


def training_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's class distribution in the ticker topic and whether it has enough training data."""
    updates = _read_update_ticks(spark, data_dir)
    return training.census(updates, features.next_move_samples(updates))


def train_then_serve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train models on the stored ticks and return their predictions for the ticker stream."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    training.train_from_table(
        spark, table_path(data_dir, "ticks"), workspace / "models"
    )
    query = learning.serve_predictions(
        spark,
        frames_path,
        workspace / "models",
        workspace / "predictions",
        workspace.run(),
    )
    query.awaitTermination()
    predictions = parse_json_messages(
        workspace.messages("predictions"), learning.PREDICTION_FIELDS
    )
    return predictions.select("msg_id", "product_id", "price", "prob_up", "prediction")


def retrain_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a separate model on each complete batch of stored ticks and return the results."""
    return _evaluate_stored_batches(spark, data_dir).select(*learning.OUTCOME_FIELDS)


def retrain_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-class metrics for each model trained on a batch of stored ticks."""
    return logistic.batch_reports(_evaluate_stored_batches(spark, data_dir)).drop("seq")


def stream_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retraining result for each complete per-product batch in the ticker stream."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    learning.retrain_on_batches(
        spark, frames_path, workspace / "retraining", workspace.run()
    ).awaitTermination()
    outcomes = workspace.messages("retraining").where(
        f"topic = '{learning.OUTCOMES_TOPIC}'"
    )
    return parse_json_messages(outcomes, learning.OUTCOME_FIELDS, keep=[])


def online_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the perceptron's prediction for each stored tick, made before training on that tick."""
    predictions = perceptron.train_online(
        features.current_move_samples(read_timestamped_ticks(spark, data_dir))
    )
    return predictions.withColumnRenamed("label", "actual").select(
        "seq", *learning.PERCEPTRON_FIELDS
    )


def perceptron_forecast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the perceptron's next-return forecast metrics and final weights for each product."""
    return perceptron.forecast_report(
        features.next_return_samples(read_priced_ticks(spark, data_dir))
    )


def stream_perceptron(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the perceptron prediction published for each tick in the stream."""
    workspace = Workspace(spark)
    frames_path = table_path(data_dir, "ticker_frames")
    learning.learn_perceptron(
        spark, frames_path, workspace / "predictions", workspace.run()
    ).awaitTermination()
    return parse_json_messages(
        workspace.messages("predictions"), learning.PERCEPTRON_FIELDS
    )


def _read_update_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.read_topic_ticks(spark, table_path(data_dir, "ticker_frames"))


def _evaluate_stored_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered_ticks = number_ticks(read_priced_ticks(spark, data_dir))
    batch_size = logistic.BATCH_TICKS
    return logistic.evaluate_batches(
        build_hopping_windows(numbered_ticks, batch_size, batch_size)
    )
