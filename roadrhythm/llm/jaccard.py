"""Self-join a corpus on the Jaccard similarity of word shingles.

Documents with identical shingle sets are collapsed into one *node*. An LSH forest generates
candidates, which are verified on the full sets. Pairs are never materialized as rows: candidates
are grouped into bounded blocks (*packs*), each pair of packs containing a candidate pair forms a
*tile*, and a tile emits one row per node. This spreads large duplicate clusters across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadrhythm.llm.arrays import (
    Ragged,
    sizes_to_offsets,
    is_run_start,
    iter_text_slices,
)
from roadrhythm.llm.columns import row_struct, sanitize_text
from roadrhythm.llm.forest import LshForest
from roadrhythm.llm.words import shingle_sets
from roadrhythm.operators.components import connected_components
from roadrhythm.operators.joins import join_lookup
from roadrhythm.scratch import Workspace, materialize

SHINGLE_WORDS = 5
# Maximum number of document keys (32 bytes each) to broadcast to avoid shuffling the texts.
MAX_BROADCAST_KEYS = 2_000_000

_MATRIX_CELLS = 1 << 21
_SIGNATURE_SCHEMA = "doc struct<doc_id long, text_hash long>, content binary, size long, signature binary"


@dataclass(frozen=True)
class PackSize:
    """Approximate node and shingle limits per pack. Whichever is reached first applies."""

    nodes: int = 256
    shingles: int = 500_000


def jaccard_join(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = SHINGLE_WORDS,
    packs: PackSize = PackSize(),
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` and ``links`` for each row of ``docs`` (``doc_id``, ``text``).

    Two rows match if their similarity is at least ``forest.threshold``. A pair exactly at the
    threshold is found with probability ``forest.recall``, and pairs below it never match. ``links``
    counts a row's matches, including exact duplicates, and ``class_id`` is the minimum id in its
    connected component.

    A text shorter than ``shingle_words`` forms a single shingle. A text with no words matches only
    identical texts, and null is treated as empty. Duplicate rows match each other. Rows with a null
    id are matched normally, but ``class_id`` is null only if every id in the class is null.
    """
    with Workspace(docs.sparkSession) as workspace:
        assignments = _assign_duplicate_classes(
            workspace, docs, forest, shingle_words, packs
        )
        return materialize(
            assignments.selectExpr("doc.doc_id", "keeper.doc_id AS class_id", "links")
        )


def drop_near_duplicates(
    docs: DataFrame,
    forest: LshForest = LshForest(),
    shingle_words: int = SHINGLE_WORDS,
    packs: PackSize = PackSize(),
) -> DataFrame:
    """Keep the canonical (minimum id) row of each `jaccard_join` class, with all its columns."""
    result_workspace = Workspace(docs.sparkSession)
    with Workspace(docs.sparkSession) as workspace:
        duplicates = _assign_duplicate_classes(
            workspace, docs, forest, shingle_words, packs
        ).filter("links > 0")
        keep_flags = duplicates.groupBy(
            "doc", F.expr("doc = keeper").alias("stays")
        ).count()
        keep_flags, metrics = result_workspace.save_and_measure(
            keep_flags.filter("NOT stays OR count > 1").drop("count"),
            keys=F.count("*"),
            repeated=F.count_if("stays"),
        )
    keyed_docs = docs.select(row_struct(), _document_key())
    flagged_docs = _join_by_key(keyed_docs, keep_flags, metrics["keys"], "left")
    deduplicated = flagged_docs.filter("stays IS NULL")
    if metrics["repeated"]:
        deduplicated = deduplicated.unionByName(
            flagged_docs.filter("stays").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def _document_key() -> Column:
    """Build a composite key that handles null or duplicate ids. Struct fields compare null-safely."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash")).alias("doc")


def _min_document_key(column: str) -> Column:
    """Return the minimum document key in a group, ordering null ids last."""
    return F.min(F.struct(F.isnull(f"{column}.doc_id"), F.col(column).alias("key")))[
        "key"
    ]


def _join_by_key(
    texts: DataFrame, lookup: DataFrame, num_keys: int, how: str
) -> DataFrame:
    return texts.join(
        F.broadcast(lookup) if num_keys <= MAX_BROADCAST_KEYS else lookup, "doc", how
    )


def _assign_duplicate_classes(
    workspace: Workspace,
    docs: DataFrame,
    forest: LshForest,
    shingle_words: int,
    packs: PackSize,
) -> DataFrame:
    """Return each row's key (``doc``), canonical key (``keeper``) and match count (``links``)."""
    texts = docs.select(_document_key(), sanitize_text().alias("text"))
    signatures = workspace.save(_compute_signatures(texts, forest, shingle_words))
    distinct_contents = signatures.groupBy("content", "size", "signature").agg(
        _min_document_key("doc").alias("doc"), F.count("*").alias("copies")
    )
    nodes = workspace.save(
        distinct_contents.withColumn("node", F.monotonically_increasing_id())
    )

    candidates = forest.candidate_branches(nodes.filter("size > 0"))
    candidates, metrics = workspace.save_and_measure(
        candidates.join(nodes.select("node", "doc", "size", "copies"), "node"),
        keys=F.count("*"),
    )
    candidate_keys = candidates.select("doc", "node", "copies")
    candidate_texts = _join_by_key(texts, candidate_keys, metrics["keys"], "inner")
    tiled_texts = candidate_texts.dropDuplicates(["node"]).join(
        _assign_tiles(workspace, candidates, packs), "node"
    )
    verified = workspace.save(
        _verify_candidates(tiled_texts, forest.threshold, shingle_words)
    )

    roots = connected_components(
        verified.selectExpr("node AS left", "partner AS right")
    )
    matched_nodes = workspace.save(
        nodes.join(
            verified.groupBy("node").agg(F.sum("links").alias("near")), "node", "left"
        )
        .selectExpr("node", "content", "doc", "copies - 1 + coalesce(near, 0) AS links")
        .filter("links > 0")
        .join(roots, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    canonical_keys = matched_nodes.groupBy("root").agg(
        _min_document_key("doc").alias("keeper")
    )
    classes = join_lookup(matched_nodes, canonical_keys, ["root"], ["node"]).select(
        "content", "keeper", "links"
    )
    assignments = join_lookup(
        signatures.select("doc", "content"), classes, ["content"], ["doc"], "left"
    )
    return assignments.selectExpr(
        "doc", "coalesce(keeper, doc) AS keeper", "coalesce(links, 0) AS links"
    )


def _compute_signatures(
    texts: DataFrame, forest: LshForest, shingle_words: int
) -> DataFrame:
    """Compute the digest, size and MinHash signature of each text's shingle set."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in (batch[span] for span in iter_text_slices(batch["text"])):
                sets = shingle_sets(chunk["text"], shingle_words)
                digests = [
                    blake2b(
                        shingles if len(shingles) else text.as_buffer(), digest_size=16
                    ).digest()
                    for shingles, text in zip(sets, chunk["text"], strict=True)
                ]
                signatures = [
                    signature.tobytes() for signature in forest.signatures(sets)
                ]
                columns = [chunk["doc"], digests, sets.sizes, signatures]
                yield pa.record_batch(columns, ["doc", "content", "size", "signature"])

    return texts.mapInArrow(hash_batches, _SIGNATURE_SCHEMA)


def _assign_tiles(
    workspace: Workspace, candidates: DataFrame, packs: PackSize
) -> DataFrame:
    """Assign each ``node`` to a ``pack`` and to each tile (``low``, ``high``) where it has a candidate.

    Nodes are packed by their minimum candidate id, so members of a dense cluster are usually
    shuffled once rather than once per tree. Each pair of nodes is compared in at most one tile.
    """
    members = candidates.select("node", "size", F.explode("branches").alias("branch"))
    branch_stats = members.groupBy("branch").agg(
        F.min("node").alias("leader"), F.count("*").alias("n")
    )
    node_anchors = workspace.save(
        join_lookup(members, branch_stats.filter("n > 1"), ["branch"], ["node"])
        .groupBy("node", "size")
        .agg(
            F.min("leader").alias("anchor"), F.collect_list("branch").alias("branches")
        )
    )
    pack_fraction = F.greatest(F.col("size") / packs.shingles, F.lit(1 / packs.nodes))
    pack_counts = node_anchors.groupBy("anchor").agg(
        F.ceil(F.sum(pack_fraction)).alias("packs")
    )
    pack_id = F.xxhash64("anchor", F.pmod(F.xxhash64("node"), "packs"))
    branch_packs = workspace.save(
        join_lookup(node_anchors, pack_counts, ["anchor"], ["node"])
        .select("node", pack_id.alias("pack"), F.explode("branches").alias("branch"))
        .groupBy("branch", "pack")
        .agg(F.collect_list("node").alias("nodes"))
    )
    other_packs = branch_packs.selectExpr("branch", "pack AS other")
    # The aggregation is bounded: each side of a tile collects at most one pack's nodes per tree.
    tile_sides = (
        join_lookup(
            branch_packs, other_packs, ["branch"], ["pack"], rows_per_task=packs.nodes
        )
        .groupBy("pack", "other")
        .agg(F.array_distinct(F.flatten(F.collect_list("nodes"))).alias("nodes"))
    )
    return tile_sides.filter("pack != other OR size(nodes) > 1").selectExpr(
        "least(pack, other) AS low",
        "greatest(pack, other) AS high",
        "pack",
        "explode(nodes) node",
    )


def _verify_candidates(
    tiled_texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Compute each node's match count (``links``) and component root (``partner``) per tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        sets = shingle_sets(tile["text"].combine_chunks(), shingle_words)
        nodes, pack_ids, doc_counts = (
            tile[name].to_numpy() for name in ("node", "pack", "copies")
        )
        intersections = _intersection_sizes(sets)
        is_match = (
            intersections / (sets.sizes[:, None] + sets.sizes - intersections)
            >= threshold
        )
        # Pairs within a pack are counted only in that pack's diagonal tile (low == high).
        group_ids = nodes if tile["low"][0] == tile["high"][0] else pack_ids
        is_match &= group_ids[:, None] != group_ids
        match_counts = is_match @ doc_counts
        roots = nodes[_component_roots(is_match)]
        return pa.table(
            {"node": nodes, "partner": roots, "links": match_counts}
        ).filter(match_counts > 0)

    tiled_texts = tiled_texts.select("low", "high", "pack", "node", "copies", "text")
    # Range partitioning balances row counts; hashing could put several full tiles in one task.
    tiles = tiled_texts.repartitionByRange("low", "high").groupBy("low", "high")
    return tiles.applyInArrow(verify_tile, "node long, partner long, links long")


def _intersection_sizes(sets: Ragged) -> np.ndarray:
    """Compute pairwise intersection sizes (off-diagonal only) by multiplying incidence matrices."""
    order = np.argsort(sets.values)
    value_counts = np.diff(
        np.flatnonzero(is_run_start(sets.values[order])), append=len(order)
    )
    postings = Ragged(sets.owners()[order], sizes_to_offsets(value_counts))
    shared_indices = np.flatnonzero(value_counts > 1)
    chunk_size = _MATRIX_CELLS // len(sets)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, len(shared_indices), chunk_size):
        chunk = postings.take(shared_indices[start : start + chunk_size])
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[chunk.values, chunk.owners()] = 1
        intersections += incidence @ incidence.T
    return intersections


def _component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the minimum row index in each row's connected component."""
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]
