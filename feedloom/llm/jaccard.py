"""Exact Jaccard similarity self-join over word shingles, using vertical partitioning.

Shingles are range-partitioned by hash into fragments. The overlap of two sets is counted per fragment
and summed per pair (FS-Join; Rong et al. 2017). Fragments also generate the candidate pairs: matching
sets are identical in at least one fragment of a sufficiently fine partitioning (Deng et al. 2015).

1. Deduplicate identical sets, so exact duplicates add no comparisons.
2. Group sets that share a fine-grained segment. Only segment hashes are shuffled.
3. Find the sets near the centre of each large group (``cores``), which all match without comparison.
4. Split each group into blocks, with one tile per pair of blocks, so large groups do not skew a task.
   Block pairs within one core are skipped, so any number of lightly edited copies takes linear time.
5. Stream each tile's segments fragment by fragment and sum their partial overlaps. A tile emits
   a spanning forest and link counts rather than individual pairs.
6. Merge the forests and cores into connected components.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import batched, groupby
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.columns import unique_column_name
from feedloom.llm import cores, fragments, tasks
from feedloom.llm.components import connected_components
from feedloom.plans import sizing
from feedloom.plans.joins import broadcast_or_salted_join, salted_join
from feedloom.sources.locations import materialize

_COMMON_SHARE = 0.02
_MIN_FRAGMENTS = 4
_SHINGLES_PER_FRAGMENT = 1 << 20
_TILE_KEYS = ("group", "left", "right")


def _compute_set_signatures(
    texts: DataFrame, width: int, threshold: Fraction
) -> DataFrame:
    """Compute each text's ``size``, ``digest`` and segment keys, separating keys with no rare shingles."""

    def count_shingles(counts: np.ndarray, values: pa.Array) -> None:
        np.add.at(
            counts,
            fragments.counter_index(fragments.shingle_sets(values, width).values),
            1,
        )

    counts = tasks.sum_over_texts(
        texts, F.col("text"), count_shingles, fragments.NUM_COUNTERS, np.int64
    )
    frequency_cutoff = max(np.quantile(counts, 1 - _COMMON_SHARE), 8)
    is_common_bc = texts.sparkSession.sparkContext.broadcast(counts > frequency_cutoff)

    def compute_signatures(values: pa.Array) -> tasks.Columns:
        sets = fragments.shingle_sets(values, width)
        keys, is_common_key = fragments.segment_keys(
            sets, is_common_bc.value, threshold
        )
        return (
            sets.lengths,
            fragments.compute_digests(sets),
            keys.where(~is_common_key).to_arrow(),
            keys.where(is_common_key).to_arrow(),
        )

    fields = "size bigint, digest binary, rare_keys array<bigint>, crowded_keys array<bigint>"
    return tasks.with_fields(texts, F.col("text"), compute_signatures, fields).drop(
        "text"
    )


def _candidate_groups(sets: DataFrame) -> DataFrame:
    """Return ``id`` and ``group`` rows such that documents sharing a key also share a group.

    Documents with the same key are grouped under their smallest id, the leader. Near-duplicates share
    many keys but few leaders, and fewer still once each leader is replaced by its own smallest leader.
    """
    # A rare key is no more frequent than its rarest shingle, so its documents fit in one task.
    key_window = Window.partitionBy("key")
    rare_keys = sets.select("id", F.explode("rare_keys").alias("key"))
    rare_keys = rare_keys.select(
        "id",
        F.min("id").over(key_window).alias("leader"),
        F.max("id").over(key_window).alias("last"),
    )
    common_keys = sets.select("id", F.explode("crowded_keys").alias("key"))
    id_bounds = common_keys.groupBy("key").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    doc_leaders = rare_keys.unionByName(
        salted_join(common_keys, id_bounds, ["key"], ["id"]).drop("key")
    )
    doc_leaders = materialize(
        doc_leaders.where("leader < last").select("id", "leader").distinct()
    )
    leader_groups = (
        doc_leaders.groupBy("id")
        .agg(F.min("leader").alias("group"))
        .withColumnRenamed("id", "leader")
    )
    return salted_join(doc_leaders, leader_groups, ["leader"], ["id"]).select(
        "id", "group"
    )


def _find_central_sets(
    texts: DataFrame,
    members: DataFrame,
    width: int,
    threshold: Fraction,
    block_sets: int,
) -> DataFrame:
    """Return the ``digest`` and ``core`` of the central sets in groups larger than one block."""

    def compute_shingles(values: pa.Array) -> tasks.Columns:
        sets = fragments.shingle_sets(values, width)
        return (
            fragments.compute_digests(sets),
            sets._replace(values=sets.values.view(np.int64)).to_arrow(),
        )

    large_groups = (
        members.groupBy("group")
        .agg(F.count("*").alias("sets"))
        .where(F.col("sets") > block_sets)
    )
    candidates = salted_join(members, large_groups, ["group"], ["digest"]).groupBy(
        F.col("first_id").alias("id"), "digest"
    )
    candidates = materialize(
        candidates.agg(F.collect_list(F.struct("group", "sets")).alias("groups"))
    )
    df = broadcast_or_salted_join(texts, candidates, ["id"], ["id"])
    df = tasks.with_fields(
        df, F.col("text"), compute_shingles, "own_digest binary, shingles array<bigint>"
    )
    df = materialize(
        df.where("own_digest = digest").select("digest", "shingles", "groups")
    )
    return cores.find_cores(
        df.select("digest", "shingles", F.inline("groups")), threshold
    )


def _build_memberships(members: DataFrame, block_sets: int) -> DataFrame:
    """Return the distinct sets with a candidate outside their core, with their ``groups`` and block assignments.

    A group's first ``open_blocks`` blocks are compared with all its blocks. The rest hold its largest
    core, if that exceeds one block, and are compared only with the open blocks.
    """
    core_stats = members.groupBy("group", "core").agg(
        F.count("*").alias("sets"), F.max("size").alias("size")
    )
    main_core = F.max(
        F.when(
            F.col("core").isNotNull() & (F.col("sets") > block_sets),
            F.struct("sets", "core"),
        )
    )
    main_core_size = F.coalesce(main_core["sets"], F.lit(0))
    open_blocks = F.ceil((F.sum("sets") - main_core_size) / block_sets)
    shingles_per_block = F.least(F.sum("sets"), F.lit(block_sets)) * F.max("size")
    group_layouts = core_stats.groupBy("group").agg(
        F.sum("sets").alias("all_sets"),
        main_core["core"].alias("main_core"),
        open_blocks.alias("open_blocks"),
        (open_blocks + F.ceil(main_core_size / block_sets)).alias("blocks"),
        F.greatest(
            F.ceil(shingles_per_block / _SHINGLES_PER_FRAGMENT), F.lit(_MIN_FRAGMENTS)
        ).alias("cuts"),
    )
    in_main_core = F.col("core") == F.col("main_core")
    digest_hash = F.xxhash64("digest")
    num_open = F.col("open_blocks")
    block = F.when(
        in_main_core, num_open + F.pmod(digest_hash, F.col("blocks") - num_open)
    ).otherwise(F.pmod(digest_hash, num_open))
    num_paired_blocks = F.when(in_main_core, num_open).otherwise(F.col("blocks"))
    assignment = F.struct(
        "group", block.alias("block"), num_paired_blocks.alias("partners"), "cuts"
    )
    return (
        salted_join(
            members,
            group_layouts.where("all_sets > 1 AND open_blocks > 0"),
            ["group"],
            ["digest"],
        )
        .groupBy("digest", "size", "first_id", "copies", "core")
        .agg(F.sort_array(F.collect_list(assignment)).alias("groups"))
    )


def _build_segments(texts: DataFrame, memberships: DataFrame, width: int) -> DataFrame:
    """Split each candidate set into segments and replicate them to every tile it belongs to."""

    def generate_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        for batch in tasks.slice_batches(batches):
            sets = fragments.shingle_sets(batch["text"], width)
            rows = []
            members = batch.drop_columns("text").to_pylist()
            for idx, (digest, member) in enumerate(
                zip(fragments.compute_digests(sets), members)
            ):
                if digest == member["digest"]:
                    rows += _member_segments(member, sets.row(idx))
            if rows:
                yield list(zip(*rows))

    members = broadcast_or_salted_join(
        texts.withColumnRenamed("id", "first_id"),
        memberships,
        ["first_id"],
        ["first_id"],
    )
    fields = "group long, block long, partners long, fragment int, digest binary, first_id long, copies long, size long"
    segments = tasks.map_partitions(
        members, generate_segments, f"{fields}, shingles binary"
    )
    segments = segments.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tiled = segments.withColumns(
        {"left": F.least("block", "other"), "right": F.greatest("block", "other")}
    )
    return tiled.select(*fragments.Segment._fields)


def _member_segments(member: dict, shingles: np.ndarray) -> Iterator[tuple]:
    metadata = member["digest"], member["first_id"], member["copies"], member["size"]
    seen_groups = [] if member["core"] is None else [member["core"]]
    for group in member["groups"]:
        segments = [
            np.unique(np.array(seen_groups, np.int64)),
            *fragments.split_into_segments(shingles, group["cuts"]),
        ]
        for fragment_idx, segment in enumerate(
            segments, fragments.SEEN_GROUPS_FRAGMENT
        ):
            yield group["group"], group["block"], group[
                "partners"
            ], fragment_idx, *metadata, segment.tobytes()
        seen_groups.append(group["group"])


def _link_tiles(segments: DataFrame, threshold: Fraction) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tasks.Columns]:
        slices = (
            batch[rows]
            for batch in batches
            for rows in tasks.iter_slices(batch["shingles"])
        )
        rows = (
            fragments.Segment(*row)
            for batch_slice in slices
            for row in zip(*batch_slice.to_pydict().values())
        )
        tiles = (
            fragments.link_tile(tile, threshold)
            for _, tile in groupby(rows, attrgetter(*_TILE_KEYS))
        )
        for output_rows in batched(
            (row for tile in tiles for row in tile), tasks.SLICE_ROWS
        ):
            yield list(zip(*output_rows))

    partitioned = segments.repartition(
        sizing.get_shuffle_partitions(segments), *_TILE_KEYS
    )
    partitioned = partitioned.sortWithinPartitions(*_TILE_KEYS, "fragment", "digest")
    return tasks.map_partitions(
        partitioned,
        link_partition,
        "digest binary, first_id bigint, reached bigint, links bigint",
    )


def jaccard_components(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
    block_sets: int = 1024,
) -> DataFrame:
    """Cluster near-duplicates and return each document's id, ``n_shingles``, ``component_id`` and ``n_links``.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace
    with A-Z lowercased; a shorter text is a single shingle. Shingles are compared by 64-bit hash.
    Two documents match if their Jaccard similarity is at least ``threshold``, in exact arithmetic.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` is the number of
    direct matches. ``block_sets`` bounds the work per tile and does not affect results.

    Ids must be integers. Null and blank texts have no shingles and never match. Rows with a null id
    never match and get a null component. Duplicate rows each get a result but are counted once. Rows
    with the same id and different texts are compared separately. Texts are never truncated, other
    columns are ignored regardless of their names, and empty input yields empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(
        F.col(id_col).cast("bigint").alias("id"),
        tasks.text_or_empty(text_col).alias("text"),
    )
    signatures = materialize(
        _compute_set_signatures(texts, shingle_words, exact_threshold)
    )
    is_linkable = F.col("id").isNotNull() & (F.col("size") > 0)
    sets = signatures.where(is_linkable)
    dedup_aggs = F.min("id").alias("first_id"), F.count_distinct("id").alias("copies")
    distinct_sets = materialize(sets.groupBy("digest", "size").agg(*dedup_aggs))

    groups = _candidate_groups(sets).withColumnRenamed("id", "first_id")
    members = materialize(groups.join(distinct_sets, "first_id").distinct())
    central_sets = materialize(
        _find_central_sets(texts, members, shingle_words, exact_threshold, block_sets)
    )
    memberships = materialize(
        _build_memberships(members.join(central_sets, "digest", "left"), block_sets)
    )
    tile_links = _link_tiles(
        _build_segments(texts, memberships, shingle_words), exact_threshold
    )
    forests = materialize(
        tile_links.unionByName(
            cores.core_links(distinct_sets.join(central_sets, "digest"))
        )
    )
    roots = connected_components(forests, "first_id", "reached").withColumnRenamed(
        "node", "first_id"
    )
    linked_sets = (
        distinct_sets.join(
            forests.groupBy("digest").agg(F.sum("links").alias("links")),
            "digest",
            "left",
        )
        .withColumn("links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        .where("links > 0")
        .join(roots, "first_id", "left")
        .select("digest", F.coalesce("root", "first_id").alias("root"), "links")
    )
    return broadcast_or_salted_join(
        signatures, materialize(linked_sets), ["digest"], ["id"], "left"
    ).select(
        F.col("id").alias(id_col),
        F.col("size").alias("n_shingles"),
        F.coalesce(F.when(is_linkable, F.col("root")), "id").alias("component_id"),
        F.coalesce(F.when(is_linkable, F.col("links")), F.lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each component from ``jaccard_components``.

    Among rows with the same id, the one whose text sorts first is kept. Rows with a null id or no
    words are all kept, and the input schema is preserved.
    """
    components = jaccard_components(
        docs, id_col, text_col, shingle_words, threshold
    ).dropna(subset=["component_id"])
    is_first_col = unique_column_name("_is_first", docs)
    rank_col = unique_column_name("_rank", docs)
    id_stats = components.groupBy(id_col).agg(
        F.bool_or(F.col(id_col) == F.col("component_id")).alias(is_first_col),
        F.count("*").alias(rank_col),
    )
    duplicate_ids = materialize(
        id_stats.where(~F.col(is_first_col) | (F.col(rank_col) > 1)).drop(rank_col)
    )
    flagged = broadcast_or_salted_join(
        docs, duplicate_ids, [id_col], [text_col], "left"
    )
    deduped = flagged.where(F.col(is_first_col).isNull())
    if not duplicate_ids.where(is_first_col).isEmpty():
        row_number = F.row_number().over(Window.partitionBy(id_col).orderBy(text_col))
        deduped = deduped.union(
            flagged.where(is_first_col)
            .withColumn(rank_col, row_number)
            .where(F.col(rank_col) == 1)
            .drop(rank_col)
        )
    return deduped.drop(is_first_col).to(docs.schema)
