"""Near-duplicate document clustering, using SetSketch LSH for candidates and full shingle sets for verification.

1. Deduplicate documents with identical shingle sets. Split each set's registers into LSH bands; sets that match
   in a band share a bucket. With 32 bands of 4, a pair with similarity 0.8 is missed once in 20 million.
2. The minimum id in a bucket is its leader, and the other members are its followers. Compare each follower with
   the leader, first by sketch likelihood and then on the full sets. This takes linear work and connects even
   very large groups of near duplicates.
3. If a leader's followers still span multiple groups, compare them exactly, in tiles (block pairs) of bounded
   size and once across all of the leader's buckets. No bucket is truncated.
4. An oversized follower set, such as pages from one template, would need too many tiles. Split it first with
   an exact prefix filter, so that only documents that share one of their rarest shingles are compared.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strandloom.errors import InputError
from strandloom.execution import (
    materialize_and_cleanup,
    materialize,
    write_with_metrics,
    eager_shuffle_cleanup,
    ensure_parallelism,
)
from strandloom.functions.buffers import build_list_array, find_run_starts
from strandloom.functions.columns import columns
from strandloom.llm import setsketch
from strandloom.llm.arrays import iter_batch_chunks, row_indices
from strandloom.llm.bloom import split_by_membership
from strandloom.llm.shingles import ShingleSets, intersection_size
from strandloom.operators.traversal import connected_components, local_components

N_BANDS = setsketch.N_REGISTERS // 4

# Drop a pair without verification only if the threshold is this many nats less likely than the best estimate.
LIKELIHOOD_MARGIN = 16.0

BLOCK_SHINGLES = 1 << 18
BLOCK_SETS = 1 << 10

# Prefix filtering a text shuffles about as much as replicating it to this many tiles. Both produce the same edges.
CROWD_BLOCKS = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their ``width``-word shingle sets have a Jaccard similarity of at least ``percent`` %."""

    width: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.width < 1 or not 70 <= self.percent <= 100:
            raise InputError(
                "shingles need at least one word, and the bands suit similarities of 70 to 100 %"
            )

    def holds(
        self, shared: np.ndarray, sizes_a: np.ndarray, sizes_b: np.ndarray
    ) -> np.ndarray:
        return (shared > 0) & (
            100 * shared >= self.percent * (sizes_a + sizes_b - shared)
        )


def sketch_documents(docs: DataFrame, width: int) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, 128-bit shingle set ``digest`` and four-register LSH ``bands``."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], width)
            bands = setsketch.sketch(shingle_sets.hashes, shingle_sets.sizes).view(
                "<i8"
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": shingle_sets.sizes,
                    "digest": [digest.tobytes() for digest in shingle_sets.digests()],
                    "bands": build_list_array(
                        np.full(len(chunk), N_BANDS), pa.array(bands.ravel())
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>",
    )


def _assign_bucket_leaders(sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``leader`` (minimum id) of each of its LSH buckets, excluding self-pairs."""
    members = sketches.select("doc_id", F.posexplode("bands")).select(
        "doc_id", F.xxhash64("pos", "col").alias("bucket")
    )
    leaders = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    collisions = members.join(
        materialize(leaders.where("leader < last").drop("last")), "bucket"
    )
    return collisions.where("doc_id != leader").select("leader", "doc_id").distinct()


def _filter_candidate_pairs(
    pairs: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep the ``(leader, doc_id)`` pairs that could meet the threshold, given their set sizes and sketches."""

    def unpack_registers(bands: pa.ListArray) -> np.ndarray:
        return bands.flatten().to_numpy().view("<u2").reshape(-1, setsketch.N_REGISTERS)

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch["n_leading"].to_numpy(), batch["n_shingles"].to_numpy()
            likelihood = setsketch.JointLikelihood(
                unpack_registers(batch["leading"]),
                unpack_registers(batch["bands"]),
                *sizes,
            )
            is_plausible = likelihood.allows(likeness.percent / 100, LIKELIHOOD_MARGIN)
            yield batch.select(["leader", "doc_id"]).filter(
                is_plausible & likeness.holds(np.minimum(*sizes), *sizes)
            )

    signatures = sketches.select("doc_id", "n_shingles", "bands")
    return (
        pairs.join(signatures.toDF("leader", "n_leading", "leading"), "leader")
        .join(signatures, "doc_id")
        .mapInArrow(filter_batches, "leader bigint, doc_id bigint")
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return edges ``(u, v)`` for the ``(leader, doc_id)`` pairs whose exact Jaccard similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            leader_texts = chunk["leading"].dictionary_encode()
            leader_indices = leader_texts.indices.to_numpy()
            doc_sets, leader_sets = (
                ShingleSets.of(side, likeness.width)
                for side in (chunk["text"], leader_texts.dictionary)
            )
            leader_shingles = leader_sets.split()
            shared = np.array(
                [
                    intersection_size(shingles, leader_shingles[i])
                    for shingles, i in zip(doc_sets.split(), leader_indices)
                ]
            )
            is_match = likeness.holds(
                shared, doc_sets.sizes, leader_sets.sizes[leader_indices]
            )
            yield pa.record_batch({"u": chunk["leader"], "v": chunk["doc_id"]}).filter(
                is_match
            )

    text_pairs = pairs.join(texts.toDF("leader", "leading"), "leader").join(
        texts, "doc_id"
    )
    return text_pairs.mapInArrow(verify_batches, "u bigint, v bigint")


def _filter_multi_group_followers(followers: DataFrame) -> DataFrame:
    """Keep the rows of leaders whose followers span more than one ``group``."""
    multi_group_leaders = (
        followers.groupBy("leader")
        .agg((F.min("group") < F.max("group")).alias("mixed"))
        .where("mixed")
    )
    return materialize(
        followers.join(materialize(multi_group_leaders), "leader", "left_semi")
    )


def _prune_candidates(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``doc_id`` and ``n_shingles``, dropping candidates with too many shingles exclusive to their group.

    Documents that share only a common passage inflate a bucket. This count prunes them without pairwise comparison.
    Each chunk emits one row per shingle with all its document ids, so large groups do not create hot keys.
    """

    def build_inverted_index(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], likeness.width)
            order = np.argsort(shingle_sets.hashes)
            hashes = shingle_sets.hashes[order].view(np.int64)
            doc_indices = row_indices(shingle_sets.sizes)[order]
            starts = find_run_starts(hashes)
            groups = chunk["group"].to_numpy()[doc_indices]
            yield pa.record_batch(
                {
                    "shingle": hashes[starts],
                    "low": np.minimum.reduceat(groups, starts),
                    "high": np.maximum.reduceat(groups, starts),
                    "holders": build_list_array(
                        np.diff(starts, append=len(hashes)),
                        chunk["doc_id"].take(doc_indices),
                    ),
                }
            )

    postings = candidates.mapInArrow(
        build_inverted_index,
        "shingle bigint, low bigint, high bigint, holders array<bigint>",
    )
    exclusive_shingles = (
        postings.groupBy("shingle")
        .agg((F.min("low") == F.max("high")).alias("private"))
        .where("private")
    )
    exclusive_counts = (
        postings.join(materialize(exclusive_shingles), "shingle", "left_semi")
        .select(F.explode("holders").alias("doc_id"))
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    # Counts are summed across all texts of an id, so an id with multiple texts is never pruned.
    sizes = candidates.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.count("*").alias("n_texts")
    )
    can_match = f"100 * coalesce(n_private, 0) <= {100 - likeness.percent} * n_shingles"
    return (
        sizes.join(exclusive_counts, "doc_id", "left")
        .where(f"n_texts > 1 OR {can_match}")
        .select("doc_id", "n_shingles")
    )


def _compute_prefixes(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each set's prefix: its rarest shingles, one more than a match can leave unshared (Xiao et al. 2008).

    The rarest shingle shared by two matching sets is in both prefixes. The smaller set allows fewer unshared
    shingles, so it must have that shingle in a shorter prefix, flagged by ``may_be_smaller``.
    """

    def hash_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_batch_chunks(batches):
            shingle_sets = ShingleSets.of(chunk["text"], likeness.width)
            hashes = build_list_array(
                shingle_sets.sizes, pa.array(shingle_sets.hashes.view(np.int64))
            )
            yield chunk.select(["doc_id", "group"]).append_column("hashes", hashes)

    doc_shingles = candidates.mapInArrow(
        hash_shingles, "doc_id bigint, group bigint, hashes array<bigint>"
    ).selectExpr(
        "*", "bigint(size(hashes)) AS n_shingles", "xxhash64(hashes) AS set_key"
    )
    doc_shingles = doc_shingles.withColumn("shingle", F.explode("hashes")).drop(
        "hashes"
    )
    doc_frequencies = materialize(
        doc_shingles.groupBy("shingle").count().where("count > 1")
    )
    frequency_window = Window.partitionBy("doc_id", "set_key").orderBy(
        F.asc_nulls_first("count"), "shingle"
    )
    scaled_max_unshared = f"{100 - likeness.percent} * n_shingles"
    return (
        doc_shingles.join(doc_frequencies, "shingle", "left")
        .withColumn("n_rarer", F.dense_rank().over(frequency_window).cast("bigint") - 1)
        .where(f"count IS NOT NULL AND 100 * n_rarer <= {scaled_max_unshared}")
        .withColumn(
            "may_be_smaller",
            F.expr(f"{100 + likeness.percent} * n_rarer <= {scaled_max_unshared}"),
        )
        .select("shingle", "doc_id", "group", "n_shingles", "may_be_smaller")
    )


def _assign_prefix_leaders(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Assign a new leader per prefix shingle: the minimum id that has the shingle in its shorter prefix."""
    prefixes = materialize(_compute_prefixes(candidates, likeness))
    leaders = (
        prefixes.groupBy("shingle")
        .agg(
            F.expr("min(if(may_be_smaller, doc_id, NULL)) AS leader"),
            F.expr("min(group) < max(group) AS mixed"),
        )
        .where("leader IS NOT NULL AND mixed")
    )
    return (
        prefixes.join(materialize(leaders), "shingle")
        .groupBy("leader", "doc_id", "group")
        .agg(
            F.max("n_shingles").alias("n_shingles"),
            F.bool_or("may_be_smaller").alias("may_be_smaller"),
        )
    )


def _plan_block_layouts(members: DataFrame) -> DataFrame:
    """Return each leader's ``largest`` group and the number of blocks needed for its followers.

    The largest group is assigned to *inner* blocks. Other followers go to *outer* blocks if they may be
    the smaller set of a matching pair, and to *passive* blocks otherwise.
    """
    load_expr = f"greatest(n_shingles, {BLOCK_SHINGLES // BLOCK_SETS})"
    return (
        members.groupBy("leader", "group")
        .agg(
            F.expr(f"sum({load_expr}) AS load"),
            F.expr(f"sum(if(may_be_smaller, 0, {load_expr})) AS passive"),
        )
        .groupBy("leader")
        .agg(
            *columns(
                "max(struct(load, group, passive)) AS top",
                "sum(load) AS load",
                "sum(passive) AS passive",
            )
        )
        .selectExpr(
            "leader",
            "top.group AS largest",
            f"ceil(top.load / {BLOCK_SHINGLES}) AS n_inner",
            f"ceil((load - top.load - passive + top.passive) / {BLOCK_SHINGLES}) AS n_outer",
            f"ceil((passive - top.passive) / {BLOCK_SHINGLES}) AS n_passive",
        )
    )


def _replicate_to_tiles(
    members: DataFrame, candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Replicate each follower to its leader's tiles, the block pairs ``(low, high)``, that include its ``block``.

    Inner-inner and passive-passive pairs are skipped. Oversized follower sets are reassigned to prefix leaders.
    """
    members = members.withColumn("may_be_smaller", F.lit(True))
    is_oversized = f"n_outer > {CROWD_BLOCKS}"
    layouts, n_oversized = write_with_metrics(
        _plan_block_layouts(members), f"count_if({is_oversized})"
    )
    if n_oversized:
        oversized = layouts.where(is_oversized)
        docs_to_reassign = materialize(
            candidates.join(
                members.join(oversized, "leader", "left_semi"), "doc_id", "left_semi"
            )
        )
        other_members = members.join(oversized, "leader", "left_anti")
        members = materialize(
            other_members.unionByName(
                _assign_prefix_leaders(ensure_parallelism(docs_to_reassign), likeness)
            )
        )
        layouts = materialize(_plan_block_layouts(members))
    block_expr = """CASE WHEN group = largest THEN pmod(hash(doc_id), n_inner)
                    WHEN may_be_smaller THEN n_inner + pmod(hash(doc_id), n_outer)
                    ELSE n_inner + n_outer + pmod(hash(doc_id), n_passive) END"""
    first_block = "if(group = largest, n_inner, 0)"
    last_block = (
        "n_inner + n_outer + if(group = largest OR may_be_smaller, n_passive, 0) - 1"
    )
    return (
        members.join(layouts, "leader")
        .selectExpr(
            "leader",
            "doc_id",
            f"{block_expr} AS block",
            f"explode(sequence({first_block}, {last_block})) AS other",
        )
        .selectExpr(
            "leader",
            "least(block, other) AS low",
            "greatest(block, other) AS high",
            "block",
            "doc_id",
        )
    )


def _links_within_tiles(tiles: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return spanning forest edges ``(u, v)`` that connect the groups with matching documents in each tile."""

    def compare_blocks(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
        low, high = (
            tile.filter(tile["block"].to_numpy() == block.as_py()) for block in key[1:]
        )
        low_sets, high_sets = (
            ShingleSets.of(side["text"].combine_chunks(), likeness.width)
            for side in (low, high)
        )
        low_idx, high_idx = np.nonzero(
            likeness.holds(
                low_sets.overlaps(high_sets), low_sets.sizes[:, None], high_sets.sizes
            )
        )
        roots = local_components(
            low["group"].to_numpy()[low_idx], high["group"].to_numpy()[high_idx]
        )
        return pa.table(roots).rename_columns(["u", "v"])

    return (
        tiles.groupBy("leader", "low", "high")
        .applyInArrow(compare_blocks, "u bigint, v bigint")
        .where("u != v")
    )


def _find_follower_edges(
    members: DataFrame,
    sketches: DataFrame,
    texts: DataFrame,
    likeness: SimilarityConfig,
) -> DataFrame:
    """Find the cross-group edges missed by the leader comparisons, given the followers and their ``group``."""
    unresolved = _filter_multi_group_followers(members)
    doc_sizes = (
        unresolved.select("doc_id", "group")
        .distinct()
        .join(sketches.select("doc_id", "n_shingles"), "doc_id")
    )
    candidates = materialize(texts.join(materialize(doc_sizes), "doc_id"))
    eligible_docs = materialize(_prune_candidates(candidates, likeness))
    followers_to_compare = _filter_multi_group_followers(
        unresolved.join(eligible_docs, "doc_id")
    )
    tiles = _replicate_to_tiles(followers_to_compare, candidates, likeness)
    return _links_within_tiles(tiles.join(candidates, "doc_id"), likeness).distinct()


def _find_duplicate_components(
    docs: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Map the ``doc_id`` of each distinct set with a match to ``least``, the minimum id in its connected component."""
    followers = materialize(_assign_bucket_leaders(sketches))
    candidate_ids = materialize(
        followers.selectExpr("explode(array(doc_id, leader)) AS doc_id").distinct()
    )
    texts = materialize(
        split_by_membership(docs.dropna(), F.col("doc_id"), candidate_ids)[0].distinct()
    )
    pairs = materialize(_filter_candidate_pairs(followers, sketches, likeness))
    initial_groups = materialize(
        connected_components(_verify_pairs(pairs, texts, likeness)).toDF(
            "doc_id", "group"
        )
    )
    members = followers.join(initial_groups, "doc_id", "left").selectExpr(
        "leader", "doc_id", "coalesce(group, doc_id) AS group"
    )
    edges = initial_groups.toDF("u", "v").union(
        _find_follower_edges(materialize(members), sketches, texts, likeness)
    )
    groups = materialize(connected_components(edges).toDF("doc_id", "group"))
    return groups.join(
        materialize(groups.groupBy("group").agg(F.min("doc_id").alias("least"))),
        "group",
    ).drop("group")


def _doc_id_as_long() -> Column:
    return F.col("doc_id").cast("bigint").alias("doc_id")


def near_duplicate_groups(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its component) and ``kept``.

    Texts of any length are compared in full, with ASCII letters lowercased. A text shorter than the shingle
    width is a single shingle. Null, empty and blank texts have no shingles and never match. Rows with a null
    id never match either; they are kept, with a null component. Duplicate rows are each reported, and rows
    with the same id share their edges. Other columns are ignored; empty input gives an empty result.
    """
    texts = docs.select(_doc_id_as_long(), "text")

    def assign_components() -> DataFrame:
        sketches = materialize(
            sketch_documents(ensure_parallelism(texts), likeness.width)
        )
        is_matchable = F.expr("n_shingles > 0 AND doc_id IS NOT NULL")
        distinct_sketches = materialize(
            sketches.where(is_matchable)
            .groupBy("digest", "n_shingles", "bands")
            .agg(F.min("doc_id").alias("doc_id"))
        )
        components = materialize(
            distinct_sketches.join(
                _find_duplicate_components(texts, distinct_sketches, likeness),
                "doc_id",
                "left",
            ).selectExpr("digest", "coalesce(least, doc_id) AS component_id")
        )
        doc_digests = sketches.select("doc_id", "n_shingles", "digest")
        return (
            doc_digests.where(is_matchable)
            .join(components, "digest")
            .unionByName(
                doc_digests.where(~is_matchable).withColumn(
                    "component_id", F.col("doc_id")
                )
            )
            .selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
            )
        )

    with eager_shuffle_cleanup(docs.sparkSession):
        return materialize_and_cleanup(docs.sparkSession, assign_components)


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns, deduplicated by non-null id and text."""
    duplicate_ids = materialize(
        near_duplicate_groups(docs, likeness)
        .where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.bool_or("kept").alias("kept"), F.count("*").alias("n_rows"))
        .where("NOT kept OR n_rows > 1")
    )
    rows = docs.select(_doc_id_as_long(), F.struct("*").alias("row"))
    flagged, unflagged = split_by_membership(
        rows.where("doc_id IS NOT NULL"),
        F.col("doc_id"),
        duplicate_ids.select("doc_id"),
    )
    deduplicated = (
        flagged.join(duplicate_ids.where("NOT kept"), "doc_id", "left_anti")
        .withColumn("content", F.xxhash64("row.text"))
        .dropDuplicates(["doc_id", "content"])
        .drop("content")
    )
    return (
        unflagged.unionByName(deduplicated)
        .unionByName(rows.where("doc_id IS NULL"))
        .select("row.*")
    )
