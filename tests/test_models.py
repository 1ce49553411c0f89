"""Test samples, splits, logistic models and the perceptron against single-node reference implementations."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedloom.ml import (
    features,
    kernels,
    logistic,
    metrics,
    perceptron,
    preparation,
    training,
)
from feedloom.ml.features import FEATURES
from feedloom.ml.models import DirectionModels, format_prediction, save_models
from feedloom.operators import ticks
from feedloom.queries import models, models_sql, samples_sql
from feedloom.sources import locations
from feedloom.sources.topics import open_topic
from feedloom.streaming import learning
from feedloom.streaming.run import Run
from tests.building import (
    make_frame,
    messages,
    random_walk,
    make_series,
    make_ticker,
    make_timed_series,
    values,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

PRICES = [100, 101, 100, 102, 101, 101, 103, 102]


class ReferenceLogisticRegression:
    """Logistic regression fitted by full-batch iteratively reweighted least squares (IRLS)."""

    def __init__(self, samples, scaled=True):
        raw = samples[list(FEATURES)].to_numpy()
        self.labels = samples["label"].to_numpy(float)
        self.means = raw.mean(axis=0) if scaled else 0
        self.scales = (
            np.where(np.ptp(raw, axis=0) > 0, raw.std(axis=0), 1) if scaled else 1
        )
        self.inputs = self.design(samples)
        positive_rate = self.labels.mean()
        self.weights = np.where(
            self.labels == 1, 0.5 / positive_rate, 0.5 / (1 - positive_rate)
        )
        self.theta = np.zeros(6)
        ridge = np.diag([1.0] * 5 + [0.0])
        for _ in range(80):
            probs = self.probability(samples)
            hessian = self.inputs.T @ (
                self.inputs * (self.weights * probs * (1 - probs))[:, None]
            )
            neg_gradient = (
                self.inputs.T @ (self.weights * (self.labels - probs))
                - ridge @ self.theta
            )
            self.theta += np.linalg.solve(hessian + ridge, neg_gradient) / 2

    def design(self, samples):
        z_scores = (samples[list(FEATURES)].to_numpy() - self.means) / self.scales
        return np.column_stack([z_scores, np.ones(len(z_scores))])

    def probability(self, samples):
        return np.exp(-np.logaddexp(0, -self.design(samples) @ self.theta))

    def objective(self, theta):
        margins = self.inputs @ theta
        loss = np.logaddexp(0, margins) - self.labels * margins
        return self.weights @ loss + np.sum(np.square(theta[:5])) / 2

    def assert_optimal(self, coefficients, intercept, objective):
        optimum = pytest.approx(self.objective(self.theta), rel=1e-8)
        assert objective == optimum
        assert self.objective([*coefficients, intercept]) == optimum


def reference_perceptron(samples: list[dict]) -> tuple[list[dict], dict]:
    weights_by_product = defaultdict(lambda: [0.0] * 6)
    for sample in sorted(samples, key=lambda row: row["seq"]):
        weights = weights_by_product[sample["product_id"]]
        inputs = [*(sample[name] for name in FEATURES), 1.0]
        activation = np.cumsum(np.multiply(weights, inputs))[-1]
        sample["prediction"] = 1 if activation >= 0 else -1
        if sample["prediction"] != sample["label"]:
            weights[:] = (weights + 0.01 * sample["label"] * np.array(inputs)).tolist()
    return samples, weights_by_product


def test_sample_has_five_deltas_and_next_move_label(spark):
    samples = features.next_move_samples(make_series(spark, PRICES))
    assert values(samples, "seq", *FEATURES, "label", order="seq") == [
        (5, 1, -1, 2, -1, 0, 1),
        (6, -1, 2, -1, 0, 2, 0),
    ]


def test_perceptron_samples_sort_by_whole_seconds_and_handle_zero_price(spark):
    points = [(0, 1), (1, 2), (2, 4), (9.9, 0), (9.1, 50), (3, 8)]
    samples = features.current_move_samples(make_timed_series(spark, points))
    assert values(samples, "seq", "price", *FEATURES, "label") == [
        (5, 50, 1, 2, 4, -8, 50, -1)
    ]


@pytest.mark.parametrize(
    ("max_ticks", "max_samples", "expected"),
    [(20, 9, 9), (10, 9, 4), (None, 30, 30), (None, None, 34)],
)
def test_training_sample_applies_optional_tick_and_sample_limits(
    spark, max_ticks, max_samples, expected
):
    sample_df = features.training_sample(
        make_series(spark, range(40)), max_ticks, max_samples
    )
    assert values(sample_df, "sample_no", order="seq") == list(range(1, expected + 1))


def test_stratified_split_is_exact_uniform_and_independent_of_partitioning(spark):
    hot_df = spark.range(200_003).selectExpr(
        "id AS seq", "'hot' AS product_id", "int(id % 7 = 0) AS label"
    )
    tied_df = spark.range(-4, 0).selectExpr(
        "id AS seq", "'tied' AS product_id", "int(id < -2) AS label"
    )
    split_df = preparation.stratified_split(hot_df.union(tied_df))
    class_counts = split_df.groupBy("product_id", "label", "test_quota").agg(
        F.count_if("is_test")
    )
    assert_same_rows(
        class_counts,
        [
            ("hot", 0, 34287, 34287),
            ("hot", 1, 5714, 5714),
            ("tied", 0, 1, 1),
            ("tied", 1, 0, 0),
        ],
    )
    test_seqs = np.sort(split_df.where("is_test").toArrow()["seq"].to_numpy())
    assert np.histogram(test_seqs, bins=10)[0] == pytest.approx(4000, rel=0.06)
    repartitioned_df = preparation.stratified_split(
        tied_df.union(hot_df).repartition(5)
    ).where("is_test")
    assert np.array_equal(
        np.sort(repartitioned_df.toArrow()["seq"].to_numpy()), test_seqs
    )


def test_constant_feature_has_unit_scale(spark):
    df = spark.range(7).selectExpr(
        "id AS seq", "'A' AS product_id", *(f"0.1D AS {name}" for name in FEATURES)
    )
    scaled = preparation.standardize(df, preparation.fit_scaling(df))
    assert set(values(scaled, "z3")) == {0.0}


def test_constant_feature_has_unit_scale_across_partitions(spark):
    constant_exprs = (
        f"0.1D * (id % 40 + {index}) AS {name}"
        for index, name in enumerate(FEATURES, 1)
    )
    df = spark.range(0, 4391, numPartitions=7).selectExpr(
        "string(id % 40) AS product_id", *constant_exprs
    )
    assert values(preparation.fit_scaling(df), "scales") == [[1] * 5] * 40


def test_absent_class_scores_zero(spark):
    counts = spark.createDataFrame(
        [("A", 0, 0, 3, 0)], ["product_id", *metrics.CONFUSION_COLUMNS]
    )
    report = metrics.classification_report(counts)
    assert values(report, "report_row", "precision", "recall", "f1", "support") == [
        ("NOT UP", 1, 1, 1, 3),
        ("UP", 0, 0, 0, 0),
        ("macro avg", 0.5, 0.5, 0.5, 3),
        ("weighted avg", 1, 1, 1, 3),
    ]


def test_sharded_fit_matches_reference_optimum(spark, configure):
    outlier_prices = random_walk(900, seed=3, reversal=0.8)
    outlier_prices[400] = 0.0
    imbalanced_prices = [1000.0 - n + 3 * (n == 200) for n in range(400)]
    prices = {
        "spiky": outlier_prices,
        "rare": imbalanced_prices,
        "small": PRICES,
        "rising": range(300),
    }
    dfs = [make_series(spark, walk, product) for product, walk in prices.items()]
    samples = training.materialize_samples(
        dfs[0].union(dfs[1]).union(dfs[2]).union(dfs[3])
    )
    configure({"spark.feedloom.shardRows": 100})
    fits = {fit.product_id: fit for fit in logistic.fit_per_key(samples).collect()}
    assert set(fits) == {"spiky", "rare", "small"}
    for product, fit in fits.items():
        reference = ReferenceLogisticRegression(
            samples.where(F.col("product_id") == product).toPandas()
        )
        reference.assert_optimal(fit.coefficients, fit.intercept, fit.objective)
        assert [*fit.coefficients, fit.intercept] == pytest.approx(
            reference.theta, abs=1e-6
        )


def test_pooled_model_minimizes_objective(spark, data_dir):
    samples = run_sql(data_dir, samples_sql.NEXT_MOVE_SAMPLES).to_pandas()
    for name in FEATURES:
        samples[name] = samples.groupby("product_id")[name].transform(
            lambda deltas: (deltas - deltas.mean())
            / (deltas.std(ddof=0) if deltas.nunique() > 1 else 1)
        )
    ((count, up_count, *coefficients, intercept, objective),) = models.fit_logistic(
        spark, data_dir
    ).collect()
    assert (count, up_count) == (len(samples), samples["label"].sum())
    ReferenceLogisticRegression(samples, scaled=False).assert_optimal(
        coefficients, intercept, objective
    )


def test_pooled_model_requires_both_labels(spark):
    assert logistic.fit_pooled(
        training.materialize_samples(make_series(spark, range(20)))
    ).isEmpty()


def test_pooled_model_has_zero_weights_for_constant_features(spark):
    one_sample_per_product = make_series(spark, PRICES[:7], "up").union(
        make_series(spark, PRICES[1:], "down")
    )
    fit = logistic.fit_pooled(
        training.materialize_samples(one_sample_per_product)
    ).first()
    assert [*fit.coefficients, fit.intercept] == pytest.approx([0] * 6)
    assert fit.objective == pytest.approx(2 * np.log(2))


def test_score_table_skips_products_without_model(spark, tmp_path):
    table_path = f"{tmp_path}/ticks"
    model_path = f"{tmp_path}/models"
    make_series(spark, PRICES, "mixed").union(
        make_series(spark, range(9), "rising")
    ).write.parquet(table_path)
    training.train_from_table(spark, table_path, model_path)
    assert (
        values(training.score_table(spark, table_path, model_path), "product_id")
        == ["mixed"] * 3
    )


def test_per_product_models_minimize_objective(spark, data_dir):
    result = models.train_direction_model(spark, data_dir)
    fitted_columns = ("accuracy", "macro_f1", "coefficients", "intercept", "objective")
    assert_matches_sql(
        result, data_dir, models_sql.TRAINED_PRODUCTS, free=fitted_columns
    )
    samples = (
        run_sql(data_dir, models_sql.STREAMED_FEATURES)
        .to_pandas()
        .dropna()
        .groupby("product_id")
    )
    for fit in result.collect():
        reference = ReferenceLogisticRegression(samples.get_group(fit.product_id))
        reference.assert_optimal(fit.coefficients, fit.intercept, fit.objective)


def test_served_probabilities_match_reference_models(spark, data_dir):
    stored = run_sql(data_dir, samples_sql.NEXT_MOVE_SAMPLES).to_pandas()
    streamed = run_sql(data_dir, models_sql.STREAMED_FEATURES).to_pandas()
    expected = {}
    for product, group in streamed.groupby("product_id"):
        samples = stored[stored["product_id"] == product]
        if samples["label"].nunique() == 2:
            expected.update(
                zip(
                    group["seq"],
                    ReferenceLogisticRegression(samples).probability(group),
                    strict=True,
                )
            )
    served = dict(values(models.train_then_serve(spark, data_dir), "msg_id", "prob_up"))
    assert served == pytest.approx(expected, abs=1e-6)


def test_holdout_accuracy_is_high_for_pattern_and_at_chance_for_noise(spark, tmp_path):
    walks = {
        "zigzag": random_walk(1506, 4, reversal=0.9),
        "noise": random_walk(1506, 5),
        "new": PRICES,
    }
    frames = [
        make_frame(make_ticker(product, str(price)))
        for product, walk in walks.items()
        for price in walk
    ]
    topic = str(tmp_path / "topic")
    model_path = str(tmp_path / "models")
    open_topic(spark, topic).append(messages(spark, frames))
    trained = training.train_from_topic(spark, topic, model_path)

    macro_avg_df = trained.report.where("report_row = 'macro avg'")
    assert values(macro_avg_df, "support") == [300, 300]
    assert dict(values(macro_avg_df, "product_id", "accuracy")) == {
        "zigzag": pytest.approx(0.9, abs=0.06),
        "noise": pytest.approx(0.5, abs=0.1),
    }
    assert values(
        trained.census.where("NOT has_enough_data"), "product_id", "samples"
    ) == [("new", 2)]
    assert_same_rows(
        spark.read.parquet(f"{model_path}/reports/000001/holdout"), trained.report
    )
    assert_same_rows(
        spark.read.parquet(f"{model_path}/reports/000001/census"), trained.census
    )
    unseen_df = make_series(spark, random_walk(30, 6), "zigzag")
    reloaded = DirectionModels.load(spark, model_path)
    assert_same_rows(
        reloaded.predict(unseen_df), DirectionModels(trained.models).predict(unseen_df)
    )


def test_holdout_report_covers_one_fifth_of_samples_per_trained_product(
    spark, data_dir
):
    report = models.holdout_report(spark, data_dir).where(
        "report_row IN ('UP', 'NOT UP')"
    )
    expected = run_sql(data_dir, models_sql.TRAINED_PRODUCTS).select(
        ["product_id", "test_samples"]
    )
    assert_same_rows(report.groupBy("product_id").sum("support"), expected)


def test_load_returns_latest_model_and_raises_if_missing(spark, tmp_path):
    path = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError, match="model"):
        DirectionModels.load(spark, path)
    for intercept in (-9.0, 1.0):
        model = spark.sql(
            f"""SELECT string(NULL) AS product_id, array_repeat(0D, 5) AS means,
            array_repeat(2D, 5) AS scales, array(0D, 0, 0, 0, -1) AS coefficients,
            {intercept}D AS intercept"""
        )
        save_models(model, path)
    scored_df = DirectionModels.load(spark, path).predict(
        make_series(spark, PRICES[:7])
    )
    assert values(
        scored_df.withColumn("line", format_prediction()), "line", order="seq"
    ) == [
        "Price: 101.00 -> Prediction: UP (Prob UP: 0.731, Prob NOT UP: 0.269)",
        "Price: 103.00 -> Prediction: NOT UP (Prob UP: 0.500, Prob NOT UP: 0.500)",
    ]


def test_untrainable_batch_does_not_fail_other_batches(spark):
    single_uptick = [1000.0 - n + 3 * (n == 500) for n in range(1055)]
    overflow_prices = [1e200 * (n % 3) for n in range(1055)]
    prices = [
        *range(1055),
        *single_uptick,
        *overflow_prices,
        *random_walk(1500, 7, reversal=0.9),
    ]
    batches = ticks.build_hopping_windows(
        ticks.number_ticks(make_series(spark, prices)), 1055, 1055
    )
    results = logistic.evaluate_batches(batches)
    assert values(
        results, "status", "error IS NOT NULL", "accuracy", order="batch_no"
    ) == [
        ("skipped", False, None),
        ("error", True, None),
        ("error", True, None),
        ("trained", False, pytest.approx(0.9, abs=0.06)),
    ]
    reports = logistic.batch_reports(results).where("report_row IN ('UP', 'NOT UP')")
    assert_same_rows(reports.groupBy("batch_no").sum("support"), [(3, 200)])


def test_batch_holdout_confusion_matrix_matches_reference(spark):
    prices = make_series(spark, random_walk(1055, 11, reversal=0.7))
    samples = (
        features.next_move_samples(prices.drop("ts"))
        .orderBy("seq")
        .limit(1000)
        .toPandas()
    )
    is_holdout = kernels._holdout_mask(samples["label"].to_numpy(bool), logistic.SEED)
    model = ReferenceLogisticRegression(samples[~is_holdout])
    confusion = Counter(
        zip(
            samples[is_holdout]["label"],
            model.design(samples[is_holdout]) @ model.theta > 0,
        )
    )
    results = logistic.evaluate_batches(
        ticks.build_hopping_windows(ticks.number_ticks(prices), 1055, 1055)
    )
    assert values(results, "true_up", "false_up", "true_not_up", "false_not_up") == [
        (
            confusion[1, True],
            confusion[0, True],
            confusion[0, False],
            confusion[1, False],
        )
    ]


def test_batch_reports_cover_holdout_of_every_trained_batch(spark, data_dir):
    up_reports = models.retrain_reports(spark, data_dir).where("report_row = 'UP'")
    statement = (
        f"SELECT product_id, batch_no, test_up FROM ({models_sql.STORED_BATCH_LABELS})"
    )
    expected = run_sql(data_dir, f"{statement} WHERE status = 'trained'")
    assert_same_rows(up_reports.select("product_id", "batch_no", "support"), expected)


def test_perceptron_predicts_before_updating_weights(spark):
    trained_df = perceptron.train_online(
        features.current_move_samples(make_series(spark, PRICES))
    )
    assert values(trained_df, "prediction", "label", order="seq") == [
        (1, -1),
        (1, 1),
        (-1, -1),
    ]
    assert values(perceptron.final_weights(trained_df), "weights") == [
        [-0.01, 0.01, -0.02, 0.01, 0, -0.01]
    ]


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (models.online_perceptron, samples_sql.THRESHOLD_SAMPLES),
        (models.stream_perceptron, models_sql.STREAMED_THRESHOLD_SAMPLES),
    ],
    ids=["stored", "streamed"],
)
def test_perceptron_predictions_match_reference(
    spark, configure, data_dir, query, statement
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 97})
    samples, _ = reference_perceptron(run_sql(data_dir, statement).to_pylist())
    columns = ("seq", "product_id", "prediction", "label", "price", "ts_ms")
    assert_same_rows(
        query(spark, data_dir), [tuple(map(row.get, columns)) for row in samples]
    )


def test_blockwise_training_matches_single_pass_predictions_and_weights(
    spark, configure
):
    early_df = make_series(spark, random_walk(40, 2), "early")
    samples = features.current_move_samples(
        make_series(spark, random_walk(2000, 1)).union(early_df)
    )
    samples = samples.union(samples.where("seq % 3 = 0"))
    initial_weights = spark.createDataFrame(
        [("A", [0.5] * 6), ("idle", [1.0] * 6)], perceptron.WEIGHTS_SCHEMA
    )

    def collect_results(trained_df):
        weights = values(
            perceptron.final_weights(trained_df),
            "product_id",
            "weights",
            order="product_id",
        )
        return (
            trained_df.columns,
            Counter(values(trained_df, "product_id", "seq", "prediction")),
            weights,
        )

    single_pass = collect_results(
        perceptron.train_online(samples, start=initial_weights)
    )
    configure({"spark.feedloom.blockRows": 700})
    blockwise_df = perceptron.train_online(samples, start=initial_weights)
    assert collect_results(blockwise_df) == single_pass
    assert max(Counter(values(blockwise_df, "spark_partition_id()")).values()) <= 700


def test_stream_trains_large_batches_blockwise_and_cleans_up_blocks(
    spark, configure, monkeypatch, tmp_path
):
    frames = [
        make_frame(make_ticker(price=str(price)), second=n)
        for n, price in enumerate(random_walk(300, 3))
    ]
    open_topic(spark, f"{tmp_path}/ticker").append(messages(spark, frames))

    def run_and_collect(name):
        run_config = Run(f"{tmp_path}/{name}-job")
        learning.learn_perceptron(
            spark, f"{tmp_path}/ticker", f"{tmp_path}/{name}", run_config
        ).awaitTermination()
        return values(
            open_topic(spark, f"{tmp_path}/{name}").scan(), "payload", order="msg_id"
        )

    single_pass = run_and_collect("whole")
    configure({"spark.feedloom.blockRows": 150})
    monkeypatch.setattr(locations, "_shared_root", lambda _: f"{tmp_path}/shared")
    assert len(single_pass) == 295
    assert run_and_collect("blocks") == single_pass
    assert not list((tmp_path / "shared").iterdir())


def test_forecast_report_matches_reference(spark, data_dir):
    samples, weights = reference_perceptron(
        run_sql(data_dir, models_sql.NEXT_RETURN_SAMPLES).to_pylist()
    )
    errors_by_product = defaultdict(list)
    for sample in samples:
        errors_by_product[sample["product_id"]].append(
            sample["prediction"] != sample["label"]
        )
    expected = [
        (
            product,
            len(error_flags),
            sum(error_flags),
            1 - sum(error_flags) / len(error_flags),
            *weights[product],
        )
        for product, error_flags in errors_by_product.items()
    ]
    assert_same_rows(models.perceptron_forecast_report(spark, data_dir), expected)
