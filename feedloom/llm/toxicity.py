"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

Texts are TF-IDF vectors over the words and stems that are discriminative for the label. Over the full
vocabulary, cosine similarity would measure topic and language, and a single slur in a long text would
have negligible weight. A block-max index finds the exact nearest neighbours. Their similarity-weighted
votes are calibrated to a probability by a logistic curve fitted to the examples' leave-one-out votes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm import tasks, words
from feedloom.llm.block_max import BlockMaxIndex
from feedloom.llm.examples import labelled_sample
from feedloom.llm.ragged import Ragged, lengths_to_offsets
from feedloom.plans.selection import get_latest_rows
from feedloom.sources.locations import materialize

_STEM_BYTES = 5
_NUM_MINHASHES = 3
# A term is discriminative if its log odds ratio, minus this many standard errors, meets the minimum.
_LEAST_LOG_ODDS, _STANDARD_ERRORS = 0.75, 2.0
# Smoothing term added to the total vote weight, so that a few distant neighbours cannot decide the score.
_NEUTRAL_VOTE = 0.5


def _extract_terms(texts: pa.Array) -> Ragged:
    return words.tokenize_normalised(texts, _STEM_BYTES)


def _term_counts(vocabulary: pd.Index, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    terms = _extract_terms(texts)
    term_ids = vocabulary.get_indexer(terms.values)
    return Ragged(term_ids, terms.offsets).where(term_ids >= 0).tally()


@dataclass(frozen=True)
class TfIdf:
    """An L2-normalised TF-IDF vectoriser that weights each term by ``(1 + ln count) * idf``."""

    vocabulary: pd.Index
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        terms, counts = _term_counts(self.vocabulary, texts)
        weights = (1 + np.log(counts)) * self.idf[terms.values]
        return terms, weights / np.repeat(
            np.sqrt(terms.reduce(weights**2)), terms.lengths
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed examples and the logistic calibration that maps their votes to a probability."""

    weighting: TfIdf
    index: BlockMaxIndex
    example_ids: pa.Array
    id_type: str
    labels: np.ndarray
    neighbours: int
    slope: float = 0.0
    intercept: float = 0.0

    def nearest(self, texts: pa.Array, count: int) -> pa.ListArray:
        terms, weights = self.weighting.vectors(texts)
        weights = Ragged(weights, terms.offsets)
        match_counts = np.zeros(terms.rows, np.int64)
        results = [(np.zeros(0, np.int64), np.zeros(0))]
        for row_index in np.flatnonzero(terms.lengths):
            results.append(
                self.index.nearest(terms.row(row_index), weights.row(row_index), count)
            )
            match_counts[row_index] = len(results[-1][0])
        example_indices, cosines = map(np.concatenate, zip(*results))
        fields = [
            self.example_ids.take(example_indices),
            self.labels[example_indices],
            np.minimum(cosines, 1),
        ]
        evidence = pa.StructArray.from_arrays(fields, ["example_id", "label", "cosine"])
        return pa.ListArray.from_arrays(
            pa.array(lengths_to_offsets(match_counts), pa.int32()), evidence
        )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates with MinHash, or every word of an often-copied toxic text would look discriminative."""
    minhash_cols = [f"family{i}" for i in range(_NUM_MINHASHES)]

    def compute_minhashes(texts: pa.Array) -> tasks.Columns:
        shingles = words.shingles(words.tokenize_normalised(texts), 5)
        salts = np.arange(_NUM_MINHASHES, dtype=np.uint64)
        return [
            shingles.reduce(words.mix64(shingles.values + salt), np.minimum).view(
                np.int64
            )
            for salt in salts
        ]

    schema_ddl = ", ".join(f"{name} bigint" for name in minhash_cols)
    deduped_df = tasks.with_fields(
        examples, F.col("text"), compute_minhashes, schema_ddl
    ).select("draw", "label", *minhash_cols)
    for name in minhash_cols:
        deduped_df = get_latest_rows(deduped_df, [name, "label"], "draw")
    return examples.join(F.broadcast(deduped_df.select("draw")), "draw")


def _select_discriminative_terms(examples: DataFrame, max_terms: int) -> pd.Index:
    """Select the terms most associated with toxic examples, or their most frequent terms if none qualifies."""

    def count_terms_by_label(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches):
            distinct_terms, _ = _extract_terms(batch["text"]).tally()
            codes, terms = pd.factorize(distinct_terms.values.view(np.int64))
            toxic_counts = np.bincount(
                codes, batch["label"].to_numpy()[distinct_terms.owners]
            )
            yield terms, toxic_counts, np.bincount(codes) - toxic_counts

    total_toxic, total_clean = examples.agg(
        *(F.count_if(F.col("label") == label) for label in (1, 0))
    ).first()
    toxic, clean = F.col("toxic"), F.col("clean")
    cells = [
        cell + 0.5 for cell in (toxic, total_toxic - toxic, clean, total_clean - clean)
    ]
    standard_error = F.sqrt(sum(1 / cell for cell in cells))
    log_odds_lower = (
        F.log(cells[0] * cells[3] / (cells[1] * cells[2]))
        - _STANDARD_ERRORS * standard_error
    )
    counts = tasks.map_partitions(
        examples.select("text", "label"),
        count_terms_by_label,
        "term bigint, toxic double, clean double",
    )
    counts = (
        counts.groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where(toxic > 0)
    )
    discriminative_df = counts.where(log_odds_lower >= _LEAST_LOG_ODDS).orderBy(
        log_odds_lower.desc(), "term"
    )
    terms = discriminative_df.limit(max_terms).toArrow()["term"]
    if not len(terms):
        terms = (
            counts.orderBy((toxic + clean).desc(), "term")
            .limit(max_terms)
            .toArrow()["term"]
        )
    return pd.Index(np.sort(terms.to_numpy().view(np.uint64)))


def _fit_tfidf(docs: DataFrame, text_col: str, vocabulary: pd.Index) -> TfIdf:
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def add_doc_frequencies(totals: np.ndarray, texts: pa.Array) -> None:
        totals += np.bincount(
            _term_counts(vocabulary_bc.value, texts)[0].values, minlength=len(totals)
        )
        totals[-1] += len(texts)

    totals = tasks.sum_over_texts(
        docs,
        tasks.text_or_empty(text_col),
        add_doc_frequencies,
        len(vocabulary) + 1,
        np.int64,
    )
    return TfIdf(vocabulary, 1 + np.log((1 + totals[-1]) / (1 + totals[:-1])))


def _build_indexed_model(
    examples: DataFrame, tfidf: TfIdf, neighbours: int
) -> ToxicityModel:
    tfidf_bc = examples.sparkSession.sparkContext.broadcast(tfidf)

    def vectorise(texts: pa.Array) -> tasks.Columns:
        terms, weights = tfidf_bc.value.vectors(texts)
        return terms.to_arrow(), Ragged(weights, terms.offsets).to_arrow()

    vectors = tasks.with_fields(
        examples, F.col("text"), vectorise, "terms array<bigint>, weights array<double>"
    )
    # Cluster examples by their highest-weighted term to tighten the per-block upper bounds.
    top_term = F.array_max(F.arrays_zip("weights", "terms"))["terms"]
    table = (
        vectors.where(F.size("terms") > 0)
        .withColumn("heaviest", top_term)
        .drop("text")
        .toArrow()
    )
    table = table.sort_by([("heaviest", "ascending"), ("draw", "ascending")])
    terms, weights = table["terms"].combine_chunks(), table["weights"].combine_chunks()
    terms = Ragged(
        terms.flatten().to_numpy(), lengths_to_offsets(terms.value_lengths().to_numpy())
    )
    index = BlockMaxIndex(terms, weights.flatten().to_numpy(), len(tfidf.vocabulary))
    ids = table["example_id"].combine_chunks()
    id_type = examples.schema["example_id"].dataType.simpleString()
    return ToxicityModel(
        tfidf, index, ids, id_type, table["label"].to_numpy(), neighbours
    )


def _with_evidence(
    docs: DataFrame, text: Column, model: ToxicityModel, count: int
) -> DataFrame:
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema_ddl = (
        f"evidence array<struct<example_id:{model.id_type},label:int,cosine:double>>"
    )
    return tasks.with_fields(
        docs, text, lambda texts: [model_bc.value.nearest(texts, count)], schema_ddl
    )


def _toxic_vote_share(evidence: Column) -> Column:
    """Return the smoothed share of toxic votes, weighting each neighbour by its squared cosine similarity."""
    toxic_weight = F.aggregate(
        evidence, F.lit(0.0), lambda acc, x: acc + x["label"] * x["cosine"] ** 2
    )
    return toxic_weight / F.aggregate(
        evidence, F.lit(_NEUTRAL_VOTE), lambda acc, x: acc + x["cosine"] ** 2
    )


def calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve, weakly regularised towards a simple majority vote."""
    prior, penalty = np.array([8.0, -4.0]), 0.02
    design = np.column_stack([votes, np.ones(len(votes))])
    theta = np.zeros(2)
    for _ in range(100):
        probability = 1 / (1 + np.exp(-design @ theta))
        gradient = design.T @ (probability - labels) + penalty * (theta - prior)
        step = np.linalg.solve(
            design.T * (probability * (1 - probability)) @ design + penalty * np.eye(2),
            gradient,
        )
        theta -= step / max(1, np.abs(step).max())
    return float(theta[0]), float(theta[1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    id_col: str = "doc_id",
    text_col: str = "text",
    neighbours: int = 15,
    max_examples: int = 20_000,
    max_terms: int = 4096,
) -> ToxicityModel:
    """Fit a model on up to ``max_examples`` labelled texts, sampled by ``examples.labelled_sample``.

    ``max_examples`` and ``max_terms`` bound the size of the model, which is broadcast to every executor.
    Document frequencies are computed over all of ``docs``. With no examples, every text scores as non-toxic.
    """
    sample = materialize(
        labelled_sample(docs, labels, label_col, max_examples, id_col, text_col)
    )
    examples = materialize(_deduplicate_examples(sample))
    model = _build_indexed_model(
        examples,
        _fit_tfidf(docs, text_col, _select_discriminative_terms(examples, max_terms)),
        neighbours,
    )
    leave_one_out = F.filter(
        "evidence", lambda neighbour: neighbour["example_id"] != F.col("example_id")
    )
    votes = _with_evidence(examples, F.col("text"), model, neighbours + 1)
    votes = votes.select(
        "draw",
        "label",
        _toxic_vote_share(F.slice(leave_one_out, 1, neighbours)).alias("vote"),
    )
    votes = votes.toArrow().sort_by("draw")
    slope, intercept = calibrate(votes["vote"].to_numpy(), votes["label"].to_numpy())
    return replace(model, slope=slope, intercept=intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that a whole text is toxic, and the supporting ``evidence``.

    The evidence lists the nearest examples by descending similarity, as ``example_id``, ``label`` and
    ``cosine``. Ties are broken by index order, which depends only on the texts and labels. A text
    that shares no term with any example, such as a null or empty one, gets empty evidence and the
    score for a toxic vote share of zero. Duplicate rows get the same score. Empty input gives empty
    output, and existing columns with the same names as the output columns are overwritten.
    """
    margin = model.slope * _toxic_vote_share(F.col("evidence")) + model.intercept
    evidence_df = _with_evidence(
        docs, tasks.text_or_empty(text_col), model, model.neighbours
    )
    return evidence_df.withColumn("score", 1 / (1 + F.exp(-margin)))
