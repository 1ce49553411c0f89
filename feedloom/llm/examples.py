"""Bounded, deterministic sampling of labelled texts for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm import tasks


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts as ``draw``, ``example_id``, ``text`` and ``label``.

    Rows with a null id or a label other than 0 or 1 (including null) are ignored. Texts are
    deduplicated per label, keeping the smallest id. ``draw`` is a hash of text and label that
    selects and orders the sample, so models do not depend on ids or partitioning.
    """
    label = F.col(label_col).try_cast("double")
    valid_labels = labels.where(label.isin(0, 1)).select(
        F.col(id_col).alias("example_id"), label.cast("int").alias("label")
    )
    texts = docs.select(
        F.col(id_col).alias("example_id"), tasks.text_or_empty(text_col).alias("text")
    )
    texts = texts.withColumn("content", F.xxhash64("text"))
    sampled_keys = (
        texts.drop("text")
        .join(valid_labels.distinct(), "example_id")
        .groupBy("content", "label")
        .agg(F.min("example_id").alias("example_id"))
        .withColumn("draw", F.xxhash64("content", "label"))
        .orderBy("draw")
        .limit(max_examples)
    )
    sample = texts.join(
        F.broadcast(sampled_keys), ["example_id", "content"]
    ).dropDuplicates(["draw"])
    return sample.select("draw", "example_id", "text", "label")
