"""Queries that run this package's operators on a directory of corpus tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm import (
    byte_pairs,
    chat,
    decontamination,
    jaccard,
    language,
    personal_data,
    quality,
    spans,
    syncmers,
    token_counts,
    toxicity,
    vocabularies,
)
from feedloom.sources.tables import table_path

BYTE_PAIR_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_PIECES_FILE = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``conversations`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def load_byte_pair_vocabulary(
    tokenizer_dir: str | None = None,
) -> byte_pairs.Vocabulary:
    return byte_pairs.Vocabulary(
        vocabularies.read_ranks(
            vocabularies.resolve_tokenizer_path(BYTE_PAIR_RANKS_FILE, tokenizer_dir)
        )
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, *extra_cols: Column | str
) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, *extra_cols
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked benchmark items and evidence for the strongest match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    strongest_match = F.array_max(
        F.transform("leaks", lambda leak: leak.dropFields("item_id"))
    )
    return decontamination.find_leaks(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.concat_ws(",", "leaks.item_id").alias("items"),
        F.coalesce(strongest_match["overlap"], F.lit(0.0)).alias("overlap"),
        F.coalesce(F.round(strongest_match["cosine"], 2), F.lit(0.0)).alias("cosine"),
        F.coalesce(strongest_match["answer_found"], F.lit(False)).alias("answer_found"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and nearest examples, holding out a fifth of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(0, 5)
    model = toxicity.fit_toxicity(docs, labels.where(~held_out))
    return _select_predictions(
        toxicity.score_toxicity(docs, model),
        held_out,
        F.to_json("evidence").alias("evidence"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and lowest-contributing term, holding out a third of the labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = _in_fold(1, 3)
    model = quality.fit_quality(docs, labels.where(~held_out))
    return _select_predictions(
        quality.score_quality(docs, model), held_out, "weakest_term"
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard threshold of 0.9."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return jaccard.jaccard_components(docs, shingle_words=3, threshold=0.9)


def byte_pair_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and token ids."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_pairs.encode(docs, load_byte_pair_vocabulary(tokenizer_dir)).select(
        "doc_id", "n_tokens", "token_ids"
    )


def byte_pair_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return byte_pairs.round_trip(docs, load_byte_pair_vocabulary(tokenizer_dir)).select(
        "doc_id",
        "n_tokens",
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one training example per assistant turn, with its loss mask."""
    examples = chat.expand_targets(read_corpus_table(spark, data_dir, "conversations"))
    return examples.where("trainable").drop("trainable", "is_last")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint of closed syncmers and their positions."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return syncmers.fingerprint_documents(docs).select("doc_id", "fingerprint")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all PII spans of each document, plus per-kind counts and a digest of the rule-based spans."""

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    rule_based_spans = F.filter(
        "spans", lambda span: span["kind"] != personal_data.LEARNED_KIND
    )
    return personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in personal_data.PII_RULES),
        F.sha2(spans.format_spans(rule_based_spans), 256).alias("base_sha256"),
        spans.format_spans(F.col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's words, greedily matched word pieces and words the vocabulary cannot encode."""
    pieces = vocabularies.read_word_pieces(
        vocabularies.resolve_tokenizer_path(WORD_PIECES_FILE, tokenizer_dir)
    )
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents"), pieces
    )
    return counts_df.select("doc_id", "n_tokens", "n_words", "n_unknown")
