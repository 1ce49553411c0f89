"""Save and load price direction models, and score ticks with them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.ml.features import FEATURES, add_delta_features
from feedloom.ml.preparation import Z_SCORE_COLUMNS, with_z_scores
from feedloom.plans import sizing
from feedloom.plans.joins import salted_join
from feedloom.schemas import to_ddl
from feedloom.sources.locations import Location

_PARAMETER_TYPES = {
    "means": "array<double>",
    "scales": "array<double>",
    "coefficients": "array<double>",
    "intercept": "double",
}
# Model and feature scaling parameters. A null product_id marks a global model used for all products.
MODEL_SCHEMA = to_ddl({"product_id": "string", **_PARAMETER_TYPES})


def save_models(models: DataFrame, path: str) -> str:
    """Publish a new version at ``path`` and return its name. Older versions are kept for jobs still serving them."""
    model_dir = Location(models.sparkSession, path)
    version = f"{max(map(int, _versions(model_dir)), default=0) + 1:06d}"
    if not model_dir.publish(
        version, models.select("product_id", *_PARAMETER_TYPES).write.parquet
    ):
        raise FileExistsError(
            f"another job saved version {version} of {path} meanwhile"
        )
    return version


def _versions(model_dir: Location) -> list[str]:
    return [name for name in model_dir.names() if name.isdigit()]


class DirectionModels:
    """Price direction classifiers: either one model per product or a single global model."""

    def __init__(self, models: DataFrame):
        self.table = models.select("product_id", *_PARAMETER_TYPES)
        self._shared = self.table.where("product_id IS NULL").first()
        self._few = self._shared is not None or sizing.fits_broadcast(self.table)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DirectionModels:
        """Load the latest model version saved at ``path``."""
        model_dir = Location(spark, path)
        versions = _versions(model_dir)
        if not versions:
            raise FileNotFoundError(f"model not found: {path}")
        return cls((model_dir / versions[-1]).read(MODEL_SCHEMA))

    def predict(self, ticks: DataFrame) -> DataFrame:
        """Apply :meth:`score` to every priced tick with enough history to compute its features."""
        return self.score(add_delta_features(ticks)).drop(*FEATURES)

    def score(self, samples: DataFrame) -> DataFrame:
        """Add ``prediction``, ``prob_up`` and ``prob_not_up``. Products without a model are dropped."""
        if self._shared:
            df = samples.withColumns(
                {name: F.lit(self._shared[name]) for name in _PARAMETER_TYPES}
            )
        elif self._few:
            df = samples.join(F.broadcast(self.table), "product_id")
        else:
            df = salted_join(samples, self.table, ["product_id"], ["seq"])
        terms = (
            f"coefficients[{i}] * {z_col}" for i, z_col in enumerate(Z_SCORE_COLUMNS)
        )
        df = with_z_scores(df).selectExpr(
            "*", f"intercept + ({' + '.join(terms)}) AS margin"
        )
        return df.selectExpr(
            *samples.columns,
            "IF(1 / (1 + exp(-margin)) > 0.5, 'UP', 'NOT UP') AS prediction",
            "1 / (1 + exp(-margin)) AS prob_up",
            "1 / (1 + exp(margin)) AS prob_not_up",
        )


def format_prediction() -> Column:
    """Format a scored tick as a human-readable line."""
    template = "Price: %.2f -> Prediction: %s (Prob UP: %.3f, Prob NOT UP: %.3f)"
    return F.format_string(template, "price", "prediction", "prob_up", "prob_not_up")
