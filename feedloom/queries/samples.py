"""Feature engineering, labelling and preprocessing queries over the stored tick history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.ml import features, metrics, preparation
from feedloom.ml.features import FEATURES
from feedloom.ml.logistic import BATCH_TICKS
from feedloom.operators import ticks
from feedloom.plans.joins import broadcast_or_salted_join
from feedloom.queries.inputs import read_priced_ticks, read_timestamped_ticks
from feedloom.sources.locations import materialize


def delta_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick with its product's last five price deltas."""
    return features.add_delta_features(read_priced_ticks(spark, data_dir))


def next_move_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training set: five price deltas per tick, labelled by whether the next price is higher."""
    samples = features.next_move_samples(read_priced_ticks(spark, data_dir))
    return samples.select("seq", "product_id", "price", *FEATURES, "label")


def threshold_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return perceptron samples: time-ordered deltas, labelled by whether the last is a rise above the threshold."""
    return features.current_move_samples(read_timestamped_ticks(spark, data_dir))


def count_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tick's retraining batch number and position within that batch."""
    batches = ticks.assign_count_batches(
        read_priced_ticks(spark, data_dir), BATCH_TICKS
    )
    return batches.select("seq", "product_id", "price", "batch_no", "batch_pos")


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 1,000 samples for each product."""
    return features.training_sample(read_priced_ticks(spark, data_dir)).selectExpr(
        "product_id", "CAST(sample_no AS int) AS sample_no", "seq", *FEATURES, "label"
    )


def label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and balanced class weights for each product."""
    return preparation.label_balance(next_move_labels(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign 20% of each product's samples to the test set, stratified by label."""
    samples = materialize(
        next_move_labels(spark, data_dir).select("seq", "product_id", "label")
    )
    return preparation.stratified_split(samples).select(
        *samples.columns, "test_quota", "is_test"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-score all features, fitting the scaler on all but each product's last row, which has no label."""
    df = materialize(delta_features(spark, data_dir).drop("price"))
    last_seqs = materialize(
        df.groupBy("product_id").agg(F.max("seq").alias("last_seq"))
    )
    df = broadcast_or_salted_join(df, last_seqs, ["product_id"]).withColumn(
        "is_train", F.expr("seq < last_seq")
    )
    scaled = preparation.standardize(df, preparation.fit_scaling(df.where("is_train")))
    return scaled.select("seq", "product_id", "is_train", *preparation.Z_SCORE_COLUMNS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-product metrics for the mean-reversion baseline, which predicts a rise after a fall."""
    samples = next_move_labels(spark, data_dir)
    counts = metrics.confusion_counts(
        samples, F.col("label") == 1, F.col(FEATURES[-1]) < 0
    )
    return metrics.classification_report(counts)
