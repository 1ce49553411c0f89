"""Cores of large near-duplicate groups: sets guaranteed to match without pairwise comparison.

Take any set as the centre. If two sets together lack ``m`` of its shingles and add ``e`` others,
their intersection is at least ``|centre| - m`` and their union at most ``|centre| + e``. They therefore
reach Jaccard similarity ``t`` whenever ``m + t * e <= (1 - t) * |centre|``. The sets that each use at
most half of this budget form a core, which can be found in a single pass over the group.

The centre is chosen by majority vote over the shingles of a small sample of members. For edited
copies, this recovers the original text. A poor centre only shrinks the core; results are unaffected.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.plans.joins import salted_join

_CENTRE_SAMPLE_SIZE = 15


def is_central(
    overlap: Column, size: Column, centre_size: Column, threshold: Fraction
) -> Column:
    """Return whether a set sharing ``overlap`` shingles with the centre must match every other central set."""
    numerator, denominator = threshold.as_integer_ratio()
    return 2 * (
        (centre_size - overlap) * denominator + (size - overlap) * numerator
    ) <= centre_size * (denominator - numerator)


def _compute_centres(members: DataFrame) -> DataFrame:
    # Spark also applies this limit before the shuffle, so no task receives an entire large group.
    row_number = F.row_number().over(Window.partitionBy("group").orderBy("digest"))
    sample = members.withColumn("place", row_number).where(
        F.col("place") <= _CENTRE_SAMPLE_SIZE
    )
    shingles = sample.select("group", "sets", F.explode("shingles").alias("shingle"))
    shingle_counts = shingles.groupBy("group", "sets", "shingle").count()
    majority_shingles = shingle_counts.where(
        2 * F.col("count") > F.least("sets", F.lit(_CENTRE_SAMPLE_SIZE))
    )
    return majority_shingles.groupBy("group").agg(
        F.collect_list("shingle").alias("centre")
    )


def find_cores(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the ``digest`` and ``core`` of each central set, using the largest group it is central in.

    ``members`` must be materialized, with columns ``group``, ``sets`` (the group size), and each
    set's ``digest`` and ``shingles``.
    """
    joined = salted_join(members, _compute_centres(members), ["group"], ["digest"])
    joined = joined.withColumn("shared", F.array_intersect("shingles", "centre"))
    sizes = (F.size(name).cast("bigint") for name in ("shared", "shingles", "centre"))
    candidate_core = F.when(is_central(*sizes, threshold), F.struct("sets", "group"))
    return (
        joined.groupBy("digest")
        .agg(F.max(candidate_core)["group"].alias("core"))
        .dropna()
    )


def core_links(central_sets: DataFrame) -> DataFrame:
    """Return each set's minimum core id (``reached``) and the document count of its core's other sets (``links``)."""
    totals = central_sets.groupBy("core").agg(
        F.min("first_id").alias("reached"), F.sum("copies").alias("documents")
    )
    link_count = (F.col("documents") - F.col("copies")).alias("links")
    return salted_join(central_sets, totals, ["core"], ["digest"]).select(
        "digest", "first_id", "reached", link_count
    )
