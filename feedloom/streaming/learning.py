"""Streaming jobs for inference, retraining and online learning on ticker update frames."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.ml import logistic, metrics, perceptron
from feedloom.ml.features import LAGS, RETURN_THRESHOLD, current_move_samples
from feedloom.ml.models import DirectionModels, format_prediction
from feedloom.operators.frames import parse_first_ticker
from feedloom.operators.messages import to_messages
from feedloom.operators.ticks import build_hopping_windows, filter_by_product
from feedloom.sources.locations import temporary_tables
from feedloom.sources.topics import open_topic
from feedloom.streaming.run import Batch, Run, cached
from feedloom.streaming.series import Handover, SeriesHistory

PREDICTION_FIELDS = {
    "product_id": "string",
    "price": "double",
    "prediction": "string",
    "prob_up": "double",
    "prob_not_up": "double",
    "line": "string",
}
PERCEPTRON_FIELDS = {
    "product_id": "string",
    "prediction": "int",
    "actual": "int",
    "price": "double",
    "ts_ms": "bigint",
}
OUTCOME_FIELDS = {
    "product_id": "string",
    "batch_no": "bigint",
    "up_samples": "bigint",
    "status": "string",
    "test_up": "bigint",
    **dict.fromkeys(metrics.CONFUSION_COLUMNS, "bigint"),
    "accuracy": "double",
}
OUTCOMES_TOPIC = "batch-outcomes"
REPORTS_TOPIC = "batch-reports"
ERRORS_TOPIC = "batch-errors"


def serve_predictions(
    spark: SparkSession,
    source: str,
    model_path: str,
    topic: str,
    run: Run,
    product: str | None = None,
) -> StreamingQuery:
    """Load the saved models and publish a prediction of the next price move for each tick."""
    models = DirectionModels.load(spark, model_path)
    history = SeriesHistory(spark, run, LAGS)
    sink = open_topic(spark, topic)

    def process_batch(frames: DataFrame, batch: Batch) -> None:
        with history.before(_parse_update_ticks(frames, product), batch) as series:
            predictions = models.predict(series).withColumn("line", format_prediction())
            sink.append(to_messages(predictions, PREDICTION_FIELDS), batch.name)

    return run.in_order(spark, source, process_batch)


def retrain_on_batches(
    spark: SparkSession,
    source: str,
    output: str,
    run: Run,
    product: str | None = None,
    size: int = logistic.BATCH_TICKS,
    max_samples: int = logistic.BATCH_SAMPLES,
) -> StreamingQuery:
    """Train and evaluate a new model each time a product accumulates ``size`` ticks.

    Each training batch is logged to the batch-outcomes topic under ``output``. Per-label metrics
    for trained batches go to batch-reports, and errors for failed batches go to batch-errors.
    """
    history = SeriesHistory(spark, run, size - 1, numbered=True)
    sink = open_topic(spark, output)

    def to_topic_messages(df: DataFrame, columns: list[str], topic: str) -> DataFrame:
        return to_messages(df, columns).select(
            "msg_id", "key", "payload", F.lit(topic).alias("topic")
        )

    def process_batch(frames: DataFrame, batch: Batch) -> None:
        with (
            history.before(_parse_update_ticks(frames, product), batch) as series,
            cached(
                logistic.evaluate_batches(
                    build_hopping_windows(series, size, size), max_samples
                )
            ) as outcomes,
        ):
            reports = logistic.batch_reports(outcomes)
            failures = outcomes.where("status = 'error'")
            messages = (
                to_topic_messages(outcomes, list(OUTCOME_FIELDS), OUTCOMES_TOPIC)
                .union(
                    to_topic_messages(
                        reports, reports.drop("seq").columns, REPORTS_TOPIC
                    )
                )
                .union(
                    to_topic_messages(
                        failures, ["product_id", "batch_no", "error"], ERRORS_TOPIC
                    )
                )
            )
            sink.fan_out(messages, batch.name)

    return run.in_order(spark, source, process_batch)


def learn_perceptron(
    spark: SparkSession,
    source: str,
    topic: str,
    run: Run,
    product: str | None = None,
    threshold: float = RETURN_THRESHOLD,
    rate: float = perceptron.LEARNING_RATE,
) -> StreamingQuery:
    """Train an online perceptron per product and publish its predicted class for each tick."""
    sink = open_topic(spark, topic)
    history = SeriesHistory(spark, run, LAGS)
    weights_state = Handover(spark, run, "weights")

    def process_batch(frames: DataFrame, batch: Batch) -> None:
        initial_weights = weights_state.take(batch, perceptron.WEIGHTS_SCHEMA)
        with (
            temporary_tables(),
            history.before(
                _parse_update_ticks(frames, product, timed=True), batch
            ) as series,
            cached(
                perceptron.train_online(
                    current_move_samples(series, threshold), rate, start=initial_weights
                )
            ) as results,
        ):
            predictions = results.where("prediction IS NOT NULL").withColumnRenamed(
                "label", "actual"
            )
            sink.append(to_messages(predictions, PERCEPTRON_FIELDS), batch.name)
            weights_state.leave(batch.name, perceptron.final_weights(results))

    return run.in_order(spark, source, process_batch)


def _parse_update_ticks(
    frames: DataFrame, product: str | None, timed: bool = False
) -> DataFrame:
    parsed = parse_first_ticker(
        frames, require_update=True, time_from="frame" if timed else None
    )
    ticks = parsed.select("seq", "product_id", "price", *(["ts"] if timed else []))
    return filter_by_product(ticks, product)
