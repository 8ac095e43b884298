"""Cluster near-duplicate documents using DartMinHash LSH banding and exact verification.

Two texts share an edge if the weighted Jaccard similarity of their five-word shingles meets a threshold, and each
connected component is a duplicate class. Texts whose signatures match in any band are candidates. Buckets are
never capped or expanded into all pairs:

1. Exact duplicates are collapsed into one node.
2. Each bucket's members are compared with its most central member, the pivot. This resolves large clusters of
   near-duplicates in linear time.
3. Members outside their pivot's component are unmatched (the ``stray`` column). Those with too many unique shingles
   to match any other member are pruned, which eliminates buckets caused by a common passage.
4. The remaining unmatched members are compared with their pivot's other members in tiles of bounded size. Each
   tile emits only the edges that connect different components.
"""

import math
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from hopboard.llm.darts import (
    Shingles,
    jaccard_similarity_matrix,
    paired_jaccard_similarities,
    compute_minhash_signatures,
    shingle_weights,
)
from hopboard.llm.expressions import text_digest, text_or_empty
from hopboard.llm.selection import join_by_key, join_and_deduplicate, anti_join_keys
from hopboard.llm.words import gram_hashes, iter_text_chunks
from hopboard.operators.components import connected_components
from hopboard.operators.skew import lookup_join
from hopboard.storage import materialize, estimate_size_bytes, temporary_steps

SIMILARITY_THRESHOLD = 0.8
# A pair at the threshold shares no band with probability (1 - 0.8**5)**32, about 3 in a million.
NUM_BANDS = 32
BAND_WIDTH = 5
# Weight sums have floating-point error, so a similarity this close to the threshold counts as a match.
ROUNDING_TOLERANCE = 1e-9
# Target number of shingles per block (one side of a tile). Each text counts as at least MIN_SHINGLES.
BLOCK_SHINGLES = 250_000
MIN_SHINGLES = 500
# Number of edge batches a task contracts at a time, and the target input size per task.
BATCHES_PER_CONTRACTION = 100
EDGE_BYTES_PER_TASK = 8 << 20
EDGE_SCHEMA = "a long, b long, similarity double"


def _compute_band_signatures(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches, row_bytes=4096):
        signatures = compute_minhash_signatures(
            Shingles.of(chunk["text"]), NUM_BANDS * BAND_WIDTH
        )
        bands = gram_hashes(signatures.ravel(), BAND_WIDTH)[::BAND_WIDTH].astype(
            np.int64
        )
        offsets = np.arange(0, len(bands) + 1, NUM_BANDS, dtype=np.int32)
        yield chunk.drop_columns("text").append_column(
            "bands", pa.ListArray.from_arrays(offsets, bands)
        )


def _deduplicate_texts(signed: DataFrame) -> DataFrame:
    distinct_texts = signed.groupBy("key").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("bands").alias("bands"),
    )
    return materialize(distinct_texts.withColumn("node", monotonically_increasing_id()))


def _build_pivot_pairs(nodes: DataFrame) -> DataFrame:
    """Pair each ``node`` with its buckets' pivots, flagged ``crowded`` if any such bucket has more than two texts."""
    bands = nodes.select("node", explode("bands").alias("bucket"))
    shared_buckets = materialize(
        bands.groupBy(col("bucket").alias("key")).count().filter("count > 1")
    )
    members = join_by_key(bands, col("bucket"), shared_buckets).select("row.*", "count")
    members = materialize(
        members.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    pivots = members.groupBy("bucket").agg(
        F.max(struct("centrality", "node"))["node"].alias("pivot")
    )
    pairs = (
        lookup_join(members, pivots, ["bucket"])
        .filter("node != pivot")
        .groupBy("pivot", "node")
    )
    return materialize(pairs.agg((F.max("count") > 2).alias("crowded")))


def _compare_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        similarity = paired_jaccard_similarities(
            Shingles.of(chunk["text"]), Shingles.of(chunk["pivot_text"])
        )
        yield pa.record_batch(
            {"a": chunk["pivot"], "b": chunk["node"], "similarity": similarity}
        )


def _find_pivot_edges(
    pairs: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    members = pairs.select("pivot", "node").join(texts, "node")
    text_pairs = lookup_join(
        members,
        texts.toDF("pivot", "pivot_text"),
        ["pivot"],
        typical_facts=pairs,
        salt=col("node"),
    )
    return materialize(
        text_pairs.mapInArrow(_compare_pairs, EDGE_SCHEMA).filter(
            col("similarity") >= threshold
        )
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into star graphs with the same connectivity, to reduce passes over the full graph."""
    while batch_group := list(islice(batches, BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(batch_group)
        nodes, endpoints = np.unique(
            [edges["a"].to_numpy(), edges["b"].to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        endpoints = endpoints.reshape(2, -1)
        while (endpoints[0] != endpoints[1]).any():
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
        yield pa.record_batch({"a": nodes, "b": nodes[roots]})


def _find_components(edges: DataFrame) -> DataFrame:
    coalesced = edges.select("a", "b").coalesce(
        max(1, math.ceil(estimate_size_bytes(edges) / EDGE_BYTES_PER_TASK))
    )
    return connected_components(coalesced.mapInArrow(_contract_edges, "a long, b long"))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _find_unresolved_members(pairs: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members of ``crowded`` buckets, with their ``component``, for pivots that have an unmatched member."""
    candidates = pairs.filter("crowded").select("pivot", "node")
    members = _with_component(
        candidates.union(candidates.select("pivot", "pivot").distinct()), components
    )
    pivot_component = F.max(when(col("node") == col("pivot"), col("component"))).alias(
        "home"
    )
    mixed_pivots = (
        members.groupBy("pivot")
        .agg(pivot_component, (F.min("component") < F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    unresolved = lookup_join(
        members.filter("node != pivot"),
        mixed_pivots,
        ["pivot"],
        typical_facts=candidates,
        salt=col("node"),
    )
    return materialize(
        unresolved.select(
            "pivot", "node", "component", expr("component != home").alias("stray")
        )
    )


def _explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_text_chunks(batches):
        shingles = Shingles.of(chunk["text"])
        node = chunk["node"].take(shingles.owners())
        hashes = shingles.hashes.view(np.int64)
        yield pa.record_batch(
            {
                "node": node,
                "shingle": hashes,
                "weight": shingle_weights(shingles.counts),
            }
        )


def _prune_candidates(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    """Keep members with enough shared shingle weight to possibly match another, and add their total ``weight``."""
    member_texts = texts.join(members.select("node"), "node", "semi")
    shingles = materialize(
        member_texts.mapInArrow(
            _explode_shingles, "node long, shingle long, weight double"
        )
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        count("*").alias("n"), *(F.min(c).alias(c) for c in ("node", "weight"))
    )
    unique_weights = shingle_stats.filter("n = 1").select(
        "node", col("weight").alias("private")
    )
    weights = (
        shingles.drop("shingle")
        .unionByName(unique_weights, allowMissingColumns=True)
        .groupBy("node")
    )
    shared_weight = F.sum("weight") - coalesce(F.sum("private"), lit(0))
    weights = weights.agg(
        F.sum("weight").alias("weight"), shared_weight.alias("shared")
    )
    candidates = materialize(
        members.join(weights.filter(col("shared") >= threshold * col("weight")), "node")
    )
    min_weights = candidates.groupBy("pivot").agg(F.min("weight").alias("lightest"))
    min_overlap = threshold / (1 + threshold) * (col("weight") + col("lightest"))
    return materialize(
        lookup_join(candidates, min_weights, ["pivot"]).filter(
            col("shared") >= min_overlap
        )
    )


def _build_comparison_tiles(members: DataFrame) -> DataFrame:
    """Split each pivot's unmatched and matched members into blocks, and pair each unmatched block with all others."""
    is_unmatched = col("stray")
    cost = greatest("weight", lit(MIN_SHINGLES))
    unmatched_blocks, matched_blocks = (
        ceil(F.sum(cost * flag.cast("int")) / BLOCK_SHINGLES)
        for flag in (is_unmatched, ~is_unmatched)
    )
    block_counts = members.groupBy("pivot").agg(
        unmatched_blocks.alias("strays"),
        matched_blocks.alias("settled"),
        (F.min("component") < F.max("component")).alias("mixed"),
    )
    n_unmatched = col("strays")
    n_matched = col("settled")
    node_hash = xxhash64("node")
    block_id = when(is_unmatched, pmod(node_hash, n_unmatched)).otherwise(
        n_unmatched + pmod(node_hash, n_matched)
    )
    other_blocks = sequence(
        lit(0), when(is_unmatched, n_unmatched + n_matched).otherwise(n_unmatched) - 1
    )
    assignments = lookup_join(
        members, block_counts.filter("mixed"), ["pivot"]
    ).withColumn("other", explode(other_blocks))
    # Every tile also compares texts within each block, so pair a block with itself only if it is the only block.
    assignments = assignments.filter(
        (block_id != col("other")) | (n_unmatched + n_matched == 1)
    )
    tile = struct(
        "pivot",
        least(block_id, "other").alias("low"),
        greatest(block_id, "other").alias("high"),
    )
    return assignments.select("node", "component", tile.alias("tile"))


def _find_unresolved_edges(
    members: DataFrame, texts: DataFrame, threshold: float
) -> DataFrame:
    def find_cross_component_edges(tile: pa.Table) -> pa.Table:
        similarities = jaccard_similarity_matrix(
            Shingles.of(tile["text"].combine_chunks())
        )
        nodes = tile["node"].to_numpy()
        components = tile["component"].to_numpy().copy()
        edges = []
        for i, is_similar in enumerate(similarities >= threshold):
            for j in np.flatnonzero(is_similar & (components != components[i])):
                if components[j] != components[i]:
                    components[components == components[j]] = components[i]
                    edges.append((i, j))
        a, b = np.array(edges, np.int64).reshape(-1, 2).T
        return pa.table(
            {"a": nodes[a], "b": nodes[b], "similarity": similarities[a, b]}
        )

    tiled = _build_comparison_tiles(_prune_candidates(members, texts, threshold)).join(
        texts, "node"
    )
    return materialize(
        tiled.groupBy("tile").applyInArrow(find_cross_component_edges, EDGE_SCHEMA)
    )


def _assign_duplicate_classes(
    signed: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    texts = materialize(_with_component(nodes.drop("bands"), components))
    representative = F.min(struct(isnull("doc_id"), "doc_id", "key")).alias("first")
    classes = texts.groupBy("component").agg(
        representative, F.sum("copies").alias("class_size")
    )
    texts = lookup_join(texts.select("key", "component"), classes, ["component"])
    return lookup_join(signed.select("doc_id", "key"), texts, ["key"]).select(
        "doc_id",
        col("key").alias("digest"),
        col("first.doc_id").alias("class_id"),
        "class_size",
        (
            col("doc_id").eqNullSafe(col("first.doc_id"))
            & (col("key") == col("first.key"))
        ).alias("keep"),
    )


def find_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Cluster documents (``doc_id``, ``text``) whose full-text similarity is at least ``threshold``.

    Returns one row per input row: ``doc_id``, the ``digest`` of its text, ``class_id`` (the smallest id in its
    class), ``class_size``, and ``keep``, which is true for the representative document with that id.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lower-cased. Null texts are treated as
    empty, and all empty texts are duplicates. Null ids sort last, so ``class_id`` is null only if all ids in the class
    are null. Duplicate rows get identical results. Other columns are ignored. Empty input gives empty output.
    """
    if not SIMILARITY_THRESHOLD <= threshold <= 1:
        raise ValueError(
            f"the bands are laid out for thresholds from {SIMILARITY_THRESHOLD} to 1"
        )
    threshold -= ROUNDING_TOLERANCE
    documents = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    keyed = documents.withColumn("key", text_digest())
    signatures = materialize(
        keyed.mapInArrow(
            _compute_band_signatures, "doc_id long, key binary, bands array<long>"
        )
    )
    nodes = _deduplicate_texts(signatures)

    pairs = _build_pivot_pairs(nodes)
    candidate_nodes = pairs.select(
        explode(array("pivot", "node")).alias("node")
    ).distinct()
    candidate_keys = materialize(
        nodes.join(candidate_nodes, "node").select("key", "node")
    )
    texts = materialize(
        join_and_deduplicate(
            documents.select("text"), text_digest(), candidate_keys
        ).select("node", "row.text")
    )
    edges = _find_pivot_edges(pairs, texts, threshold)
    components = _find_components(edges)

    unresolved = _find_unresolved_members(pairs, components)
    if (
        not unresolved.isEmpty()
        and not (
            new_edges := _find_unresolved_edges(unresolved, texts, threshold)
        ).isEmpty()
    ):
        components = _find_components(edges.union(new_edges))
    return _assign_duplicate_classes(signatures, nodes, components)


def drop_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Keep exactly one row per class, with all columns: the one with the smallest id, breaking ties by row JSON."""
    with temporary_steps() as retain:
        duplicates = retain(
            find_near_duplicates(documents, threshold).filter("class_size > 1")
        )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_digest().alias("digest")
    )
    representative_keys = materialize(
        duplicates.filter("keep")
        .select(struct("doc_id", "digest").alias("key"))
        .distinct()
    )
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(to_json("row")))
    representatives = (
        join_by_key(documents, join_key, representative_keys)
        .withColumn("place", row_number)
        .filter("place = 1")
        .select("row.*")
    )
    return anti_join_keys(documents, text_digest(), duplicates.select("digest")).union(
        representatives
    )
