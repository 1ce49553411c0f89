"""Five-stage pipeline from raw documents to training tokens, built on ``feedloom.llm``.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last preserve the input columns. No stage truncates text, empty input produces empty
output, and extra columns pass through regardless of their names.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import byte_pairs, decontamination, jaccard, language, personal_data
from feedloom.llm.queries import load_byte_pair_vocabulary, read_corpus_table
from feedloom.sources.locations import IterationStore

MIN_LANGUAGE_SCORE = 0.6
# If even the best encoding is larger than the raw text, the text matches none of the trained languages.
MAX_BITS_PER_BYTE = 8.0


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all input columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the ``lang`` labels and drop texts with no letters or no confident match.

    This drops null and empty texts, as well as ties between two languages. Rows with a null ``lang``
    are excluded from training but still classified. Duplicate rows are all kept or all dropped.
    """
    predictions = language.identify_language(
        _wrap_rows(docs), language.fit_language_model(docs)
    )
    is_confident = (F.col("score") >= MIN_LANGUAGE_SCORE) & (
        F.col("bits_per_byte") <= MAX_BITS_PER_BYTE
    )
    return predictions.where(is_confident).select("row.*")


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, clustering at a Jaccard similarity threshold of 0.8 on five-word shingles.

    Keeps the smallest id per cluster and one copy of duplicate rows. Rows with a null id or no words are all kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Null and empty texts are kept, and null and empty items never match. Duplicate rows are all kept or all dropped.
    """
    flagged = decontamination.find_leaks(
        _wrap_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~F.col("contaminated")).select("row.*")


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Mask personal data (PII) and recompute ``n_chars`` for the texts that change.

    No rows are dropped, and null and empty texts are unchanged. Overlapping spans use the first span's mask.
    """
    redacted = personal_data.redact(personal_data.find_personal_data(_wrap_rows(docs)))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        is_unchanged = F.col("text").eqNullSafe(F.col("row.text"))
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return redacted.select(row.alias("row")).select("row.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add byte-pair ``token_ids`` and ``n_tokens`` columns, overwriting any with the same names.

    No rows are dropped. Null and empty texts produce no token ids.
    """
    return byte_pairs.encode(docs, load_byte_pair_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each reads the previous stage's output from the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    store = IterationStore()
    for _, stage in STAGES:
        docs = store.advance(stage, spark, docs, sf_dir)
    return docs
