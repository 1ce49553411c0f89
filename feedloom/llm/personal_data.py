"""PII detection using rules and bootstrapped context patterns, in native Spark expressions.

Email addresses, IP addresses, card numbers and phone numbers are detected by format rules. These
matches also seed the discovery of other identifiers (as in Snowball; Agichtein and Gravano 2000).
Each candidate identifier is an instance, and its surrounding words are its context patterns. The
bipartite graph of patterns and instances is scored iteratively: patterns are scored from their
instances, and high-confidence patterns propagate confidence to their other instances. Instances
discovered this way are reported with the kind ``identifier``.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.columns import let, unique_column_name
from feedloom.llm import spans
from feedloom.plans import sizing
from feedloom.plans.joins import broadcast_or_salted_join, salted_join
from feedloom.sources.locations import materialize

LEARNED_KIND = "identifier"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (index % 2 + 1)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid_number(digits: Column) -> Column:
        terms = F.transform(
            F.regexp_extract_all(F.reverse(digits), F.lit("."), 0), luhn_term
        )
        return F.length(digits).between(14, 19) & (
            F.aggregate(terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return (F.length(value) >= 14) & let(_extract_digits(value), is_valid_number)


class PiiRule(NamedTuple):
    """A detection rule for one kind of PII: a regex and a validator that each match must pass."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column]


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching linear
# in time and bound its stack depth on very long runs of letters or digits.
PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: F.lit(True),
    ),
    PiiRule("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    PiiRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: F.length(_extract_digits(value)).between(10, 15),
    ),
)
PII_KINDS = (*(rule.kind for rule in PII_RULES), LEARNED_KIND)

# Every rule match and candidate identifier contains a digit or an at sign. Candidates are
# alphanumeric runs joined by single punctuation characters, or groups of digits.
_PREFILTER_PATTERN = "[0-9@]"
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}._%+/@-])(?=[A-Za-z._%+/-]*+[0-9@])\+?[A-Za-z0-9@]++"
    r"(?:[._%+/-][A-Za-z0-9@]++|(?<=[0-9])[ ()]{1,2}[0-9]++(?![\p{L}.]\w))*+"
)
_MIN_IDENTIFIER_LENGTH = 6
_CONTEXT_CHARS = 48


@dataclass(frozen=True)
class BootstrapConfig:
    """Scoring and stopping parameters for bootstrapping.

    A pattern's confidence is the mean confidence of its distinct instances, smoothed by adding
    ``doubt`` pseudo-instances with confidence 0. Seeds have confidence 1. A pattern that reaches
    ``min_confidence`` propagates its confidence times ``decay`` to its other instances, which limits
    semantic drift from the seeds. Scoring stops after ``iterations``, or when no confidence increases.
    """

    min_confidence: float = 0.8
    doubt: float = 1.0
    decay: float = 0.95
    iterations: int = 3


class BootstrapResult(NamedTuple):
    """Accepted ``patterns`` and the ``instances`` they discovered, each with a ``confidence`` column."""

    patterns: DataFrame
    instances: DataFrame


def _sort_spans(pii_spans: Column) -> Column:
    """Sort spans by start offset, then by kind in ``PII_KINDS`` order."""

    def with_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"],
            F.array_position(F.lit(list(PII_KINDS)), span["kind"]),
            span.alias("span"),
        )

    return F.sort_array(F.transform(pii_spans, with_sort_key))["span"]


def find_rule_based_spans(text: Column) -> Column:
    """Return the spans of the leftmost matches of each rule in ``PII_RULES`` that pass its validator."""

    def apply_rule(rule: PiiRule) -> Column:
        def to_span_if_valid(value: Column, end: Column, *_: Column) -> Column:
            return F.when(rule.accepts(value), spans.span(value, end, rule.kind))

        return spans.find_matches(text, rule.pattern, to_span_if_valid)

    return F.when(
        text.rlike(_PREFILTER_PATTERN),
        _sort_spans(F.concat(*map(apply_rule, PII_RULES))),
    ).otherwise(spans.empty_spans())


def _context_patterns(before: Column, after: Column) -> Column:
    """Build patterns from the previous word, the previous two, and one on each side, keeping punctuation."""

    def normalise(context: Column) -> Column:
        # ASCII case folding is enough here, and the first use of ``lower`` costs each executor several seconds.
        lowercased = F.translate(
            context, string.ascii_uppercase, string.ascii_lowercase
        )
        return F.regexp_replace(lowercased, r"\s+", " ")

    def build_patterns(left: Column, right: Column) -> Column:
        unigram, bigram = (
            F.nullif(
                F.regexp_extract(left, rf"(?:\p{{L}}++\P{{L}}*+){{{n}}}$", 0), F.lit("")
            )
            for n in (1, 2)
        )
        next_word = F.nullif(F.regexp_extract(right, r"^\P{L}*+\p{L}++", 0), F.lit(""))
        slot = F.lit("<>")
        return F.array_compact(
            F.array(
                F.concat(unigram, slot),
                F.concat(bigram, slot),
                F.concat(unigram, slot, next_word),
            )
        )

    right = normalise(F.left(after, F.lit(_CONTEXT_CHARS)))
    return let(
        normalise(F.right(before, F.lit(_CONTEXT_CHARS))),
        lambda left: build_patterns(left, right),
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def find_mentions(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return one row per candidate identifier: text ``digest``, ``span``, ``instance`` and ``patterns``."""

    def build_mention(
        value: Column, end: Column, before: Column, after: Column
    ) -> Column:
        fields = spans.span(value, end, LEARNED_KIND).alias("span"), value.alias(
            "instance"
        )
        mention = F.struct(*fields, _context_patterns(before, after).alias("patterns"))
        return F.when(F.length(value) >= _MIN_IDENTIFIER_LENGTH, mention)

    texts = docs.select(F.col(text_col).cast("string").alias("text")).where(
        F.col("text").rlike(_PREFILTER_PATTERN)
    )
    texts = texts.withColumn("digest", _digest(F.col("text")))
    return texts.select(
        "digest",
        F.inline(spans.find_matches(F.col("text"), _IDENTIFIER_PATTERN, build_mention)),
    )


def bootstrap(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> BootstrapResult:
    """Score the pattern-instance graph. The first column of ``seeds`` supplies additional seeds.

    Edges are deduplicated, so duplicate texts count only once. Sums are partially aggregated before
    the shuffle and joins are salted, so arbitrarily skewed patterns and instances are supported.
    """
    edges = mentions.select(
        F.explode("patterns").alias("pattern"), "instance"
    ).distinct()
    edges = materialize(
        edges.withColumn(
            "is_seed", F.size(find_rule_based_spans(F.col("instance"))) > 0
        )
    )
    extra_seeds = (
        edges.select("instance").limit(0)
        if seeds is None
        else seeds.select(seeds[0].cast("string"))
    )
    instances = materialize(
        extra_seeds.toDF("instance")
        .dropna()
        .distinct()
        .withColumn("confidence", F.lit(1.0))
    )
    result = BootstrapResult(
        instances.toDF("pattern", "confidence").limit(0), instances
    )
    total_confidence = None
    for _ in range(config.iterations):
        patterns = materialize(_score_patterns(edges, result.instances, config))
        result = BootstrapResult(
            patterns,
            materialize(_score_instances(edges, patterns, result.instances, config)),
        )
        previous_total = total_confidence
        total_confidence = result.instances.agg(
            _exact_sum(F.col("confidence"))
        ).first()[0]
        if total_confidence == previous_total:
            break
    return result


def _exact_sum(confidence: Column) -> Column:
    """Sum as decimals, which is order-independent, so threshold checks do not depend on partitioning."""
    return F.sum(confidence.cast("decimal(12,9)")).cast("double")


def _score_patterns(
    edges: DataFrame, instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    instance_confidence = F.when(F.col("is_seed"), 1.0).otherwise(
        F.coalesce("confidence", F.lit(0.0))
    )
    return (
        broadcast_or_salted_join(edges, instances, ["instance"], ["pattern"], "left")
        .groupBy("pattern")
        .agg(
            (_exact_sum(instance_confidence) / (F.count("*") + config.doubt)).alias(
                "confidence"
            )
        )
        .where(F.col("confidence") >= config.min_confidence)
    )


def _score_instances(
    edges: DataFrame,
    patterns: DataFrame,
    known_instances: DataFrame,
    config: BootstrapConfig,
) -> DataFrame:
    return (
        broadcast_or_salted_join(
            edges.where("NOT is_seed"), patterns, ["pattern"], ["instance"]
        )
        .select("instance", (F.col("confidence") * config.decay).alias("confidence"))
        .union(known_instances)
        .groupBy("instance")
        .agg(F.max("confidence").alias("confidence"))
    )


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    seeds: DataFrame | None = None,
    config: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column with the ``start``, ``end`` and ``kind`` of each PII match in the full text.

    Spans are sorted by start, then by kind in ``PII_KINDS`` order. Spans of different kinds may
    overlap. A discovered identifier is reported wherever it occurs. Null and empty texts have no
    spans. Only the text is read, so identical texts and duplicate rows get the same spans regardless of id.
    Empty input produces empty output, and an existing ``spans`` column is overwritten.

    Texts without a digit or an at sign are never shuffled. The rest are shuffled only if the
    discovered spans are too large to broadcast.
    """
    text = F.col(text_col).cast("string")
    join_key = unique_column_name("_digest", docs)
    learned_col = unique_column_name("_learned", docs)
    mentions = materialize(find_mentions(docs, text_col))
    learned_mentions = broadcast_or_salted_join(
        mentions, bootstrap(mentions, seeds, config).instances, ["instance"], ["digest"]
    )
    spans_by_digest = materialize(
        learned_mentions.groupBy(F.col("digest").alias(join_key)).agg(
            F.collect_set("span").alias(learned_col)
        )
    )
    keyed_docs = docs.withColumn(
        join_key, F.when(text.rlike(_PREFILTER_PATTERN), _digest(text))
    )
    if sizing.fits_broadcast(spans_by_digest.select(F.explode(learned_col))):
        joined = keyed_docs.join(F.broadcast(spans_by_digest), join_key, "left")
    else:
        partition_id_col = unique_column_name("_task", docs)
        candidates = keyed_docs.where(F.col(join_key).isNotNull()).withColumn(
            partition_id_col, F.spark_partition_id()
        )
        candidates = salted_join(
            materialize(candidates),
            spans_by_digest,
            [join_key],
            [partition_id_col],
            "left",
        ).drop(partition_id_col)
        joined = candidates.unionByName(
            keyed_docs.where(F.col(join_key).isNull()), allowMissingColumns=True
        )
    pii_spans = _sort_spans(
        F.concat(
            find_rule_based_spans(text), F.coalesce(learned_col, spans.empty_spans())
        )
    )
    return joined.withColumn(
        "spans",
        F.when(F.col(join_key).isNull(), spans.empty_spans()).otherwise(pii_spans),
    ).drop(join_key, learned_col)


def redact(
    docs: DataFrame, text_col: str = "text", spans_col: str = "spans"
) -> DataFrame:
    """Replace each span with a placeholder for its kind, such as ``[EMAIL]``. Texts without spans are unchanged."""
    return docs.withColumn(
        text_col, spans.mask_spans(F.col(text_col).cast("string"), F.col(spans_col))
    )
