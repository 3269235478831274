"""Near-duplicate clustering with locality-sensitive hashing (LSH) on min-max hash signatures.

Documents with identical shingle sets are deduplicated into one node. Sets that match in a band
share a bucket, and each edge is verified on the full sets. A bucket's pairs are never enumerated:

1. Each member is compared with the bucket's pivot, its most central set. This connects a cluster
   of near duplicates of any size with about one comparison per member.
2. If a bucket still spans several components, exact filters find the remaining candidate pairs
   across components. A prefix filter prunes texts that only share boilerplate, and a bitmap filter
   prunes those just below the threshold.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyflow.llm import arrays
from tallyflow.llm.arrays import Texts
from tallyflow.llm.frames import (
    KEY,
    broadcast_if_small,
    key_columns,
    materialize,
    materialize_and_clean_up,
    text_or_empty,
    with_struct_fields,
    join_findings,
)
from tallyflow.llm.minmax import BITMAP_WORDS, Banding, parity_bitmap, shingle_sets
from tallyflow.llm.tasks import Columns, make_chunk_step, flat_map, map_rows
from tallyflow.operators.graph import connected_components

_SKETCH_SCHEMA = "size BIGINT, node BINARY, buckets ARRAY<BIGINT>"


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Cluster near-duplicate documents, adding `n_shingles`, `component_id` and `kept`.

    Each document is represented by its distinct shingles of `shingle_words` words, with ASCII
    letters lowercased. A shorter document is a single shingle. Two documents share an edge if their
    Jaccard similarity is at least `threshold`. LSH misses an edge at the threshold with probability
    `miss_rate`, and more similar pairs far less often. `component_id` is the smallest `doc_id` in
    the connected component, and `kept` is true only for that document.

    Null texts and texts without words have empty sets, match nothing and are kept. Long texts are
    not truncated. Every row is returned: rows with the same id and text get the same `kept` value,
    different texts with the same id are ordered by hash, and null ids sort last. Output columns
    overwrite existing columns of the same name.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    sketch_step = make_chunk_step(
        _compute_sketches, shingle_words, Banding.for_threshold(threshold, miss_rate)
    )

    def find_clusters() -> DataFrame:
        texts = docs.select("doc_id", *key_columns(), text_or_empty().alias("text"))
        sketches = materialize(
            with_struct_fields(
                texts, map_rows(sketch_step, _SKETCH_SCHEMA, F.col("text"))
            ).drop("text")
        )
        members = _bucket_members(sketches)
        sets = materialize(
            _build_shingle_sets(
                texts, sketches.join(members, "node", "left_semi"), shingle_words
            )
        )
        return _select_representatives(
            sketches, _find_components(members, sets, Fraction(str(threshold)))
        )

    def drop_key_fields(result: Column) -> Column:
        return result.dropFields(*KEY)

    return join_findings(
        docs,
        materialize_and_clean_up(docs.sparkSession, find_clusters),
        drop_key_fields,
    )


def _compute_sketches(batch: pa.RecordBatch, width: int, banding: Banding) -> Columns:
    """Return each shingle set's size, 128-bit digest (its `node` id) and LSH buckets."""
    sets = shingle_sets(batch["text"], width)
    sizes = np.array(list(map(len, sets)))
    buckets = banding.buckets([shingles for shingles in sets if len(shingles)]).ravel()
    bucket_lists = pa.ListArray.from_arrays(
        arrays.sizes_to_offsets(banding.bands * (sizes > 0)), buckets
    )
    return sizes, list(map(xxhash.xxh3_128_digest, sets)), bucket_lists


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node.

    A node's `centrality` is the total size of all such buckets it belongs to.
    """
    unique_sketches = sketches.select("node", "size", "buckets").distinct()
    entries = materialize(
        unique_sketches.select("node", "size", F.explode("buckets").alias("bucket"))
    )
    shared_buckets = materialize(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("node")).alias("centrality")
    members = entries.join(broadcast_if_small(shared_buckets), "bucket")
    return materialize(members.select("bucket", "node", "size", centrality))


def _build_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    """Build each candidate node's serialized `shingles` and `bitmap` from one of its documents."""

    def encode(batch: pa.RecordBatch) -> Columns:
        sets = shingle_sets(batch["text"], width)
        return [shingles.tobytes() for shingles in sets], list(map(parity_bitmap, sets))

    representatives = materialize(
        candidates.select("node", *KEY).dropDuplicates(["node"])
    )
    fields = map_rows(
        make_chunk_step(encode), "shingles BINARY, bitmap ARRAY<BIGINT>", F.col("text")
    )
    encoded = with_struct_fields(
        texts.join(broadcast_if_small(representatives), KEY), fields
    )
    return encoded.select("node", "shingles", "bitmap").distinct()


def _find_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the connected `component` of each `node` that has at least one edge."""
    most_central = F.max(F.struct("centrality", "node", "size"))
    pivot_aggs = most_central["node"].alias("pivot"), most_central["size"].alias(
        "pivot_size"
    )
    pivots = materialize(members.groupBy("bucket").agg(*pivot_aggs))
    non_pivots = members.join(broadcast_if_small(pivots), "bucket").filter(
        "node != pivot"
    )
    size_filter = _meets_threshold(
        F.least("size", "pivot_size"), F.greatest("size", "pivot_size"), threshold
    )
    edges = _confirmed(
        non_pivots.filter(size_filter).select("node", "pivot"), sets, threshold
    )

    labelled = materialize(_with_component(non_pivots, connected_components(edges)))
    component_counts = (
        labelled.select("bucket", "component").distinct().groupBy("bucket").count()
    )
    split_buckets = materialize(component_counts.filter(F.col("count") > 1))
    unresolved = labelled.join(broadcast_if_small(split_buckets), "bucket", "left_semi")
    nodes = materialize(unresolved.select("node", "size", "component").distinct())
    pairs = materialize(
        _pairs_across_components(
            materialize(_prefix_shingles(nodes, sets, threshold)), threshold
        )
    )
    return _resolve_candidate_pairs(pairs, nodes.count(), edges, sets, threshold)


def _resolve_candidate_pairs(
    pairs: DataFrame,
    n_nodes: int,
    edges: DataFrame,
    sets: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return the components once every candidate pair has been compared or is already connected.

    One edge is enough to merge two components. While many pairs remain, only each node's nearest
    candidate is compared, roughly halving the number of components, as in Borůvka's algorithm.
    """
    for _ in range(n_nodes.bit_length()):
        if pairs.count() <= 2 * n_nodes:
            break
        nearest_pairs = materialize(
            pairs.groupBy("one").agg(F.min_by("other", "distance").alias("other"))
        )
        edges = edges.union(_confirmed(nearest_pairs, sets, threshold))
        remaining_pairs = pairs.join(nearest_pairs, ["one", "other"], "left_anti")
        pairs = materialize(
            _filter_unconnected_pairs(remaining_pairs, connected_components(edges))
        )
    remaining_edges = _confirmed(pairs.select("one", "other"), sets, threshold)
    return connected_components(edges.union(remaining_edges))


def _filter_unconnected_pairs(pairs: DataFrame, components: DataFrame) -> DataFrame:
    for endpoint in ("one", "other"):
        pairs = pairs.join(
            components.toDF(endpoint, f"{endpoint}_component"), endpoint, "left"
        )
    unconnected = pairs.filter(
        "coalesce(one_component, one) != coalesce(other_component, other)"
    )
    return unconnected.select("one", "other", "distance")


def _meets_threshold(
    numerator: Column, denominator: Column, threshold: Fraction
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    joined = rows.join(broadcast_if_small(components), "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the (`source`, `target`) pairs whose exact Jaccard similarity meets the threshold."""

    def count_intersection_and_union(batch: pa.RecordBatch) -> Columns:
        concatenated = (
            np.frombuffer(buffer, np.uint64) for buffer in batch["text"].to_pylist()
        )
        diffs = [np.diff(np.sort(shingles, kind="stable")) for shingles in concatenated]
        intersection_sizes = np.array([np.count_nonzero(diff == 0) for diff in diffs])
        return (
            intersection_sizes,
            np.array(list(map(len, diffs))) + 1 - intersection_sizes,
        )

    endpoints = (
        F.least(*pairs.columns).alias("source"),
        F.greatest(*pairs.columns).alias("target"),
    )
    pairs_with_sets = (
        materialize(pairs.select(*endpoints).distinct())
        .join(sets.selectExpr("node AS source", "shingles AS one"), "source")
        .join(sets.selectExpr("node AS target", "shingles AS other"), "target")
    )
    counts = map_rows(
        make_chunk_step(count_intersection_and_union),
        "common BIGINT, all BIGINT",
        F.concat("one", "other"),
    )
    is_match = _meets_threshold(F.col("common"), F.col("all"), threshold)
    return materialize(
        with_struct_fields(pairs_with_sets, counts)
        .filter(is_match)
        .select("source", "target")
    )


def _prefix_shingles(
    nodes: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return each node's prefix: the shingles that could be the rarest it shares with a match.

    Only shingles from that rank onward can be shared, so `reach` is an upper bound on the size of
    the matching set.
    """
    node_sets = sets.join(broadcast_if_small(nodes), "node", "left_semi")
    node_sets = node_sets.selectExpr("node", "shingles AS text")
    postings = materialize(
        flat_map(
            node_sets,
            make_chunk_step(_build_inverted_index),
            "shingle BIGINT, nodes ARRAY<BINARY>",
        )
    )
    counts = postings.groupBy("shingle").agg(F.sum(F.size("nodes")).alias("n"))
    rarest_first = F.sort_array(F.collect_list(F.struct("n", "shingle")))["shingle"]
    shared_shingles = (
        postings.join(
            broadcast_if_small(materialize(counts.filter(F.col("n") > 1))), "shingle"
        )
        .select(F.explode("nodes").alias("node"), "n", "shingle")
        .groupBy("node")
        .agg(rarest_first.alias("shared"))
    )
    max_overlap = (F.size("shared") - F.col("rank")).cast("long")
    max_total_size = (
        max_overlap
        * (threshold.numerator + threshold.denominator)
        / threshold.numerator
    )
    return (
        shared_shingles.join(nodes, "node")
        .join(sets.select("node", "bitmap"), "node")
        .select("*", F.posexplode("shared").alias("rank", "shingle"))
        .filter(_meets_threshold(max_overlap, F.col("size"), threshold))
        .withColumn("reach", max_total_size - F.col("size"))
        .drop("shared", "rank")
    )


def _build_inverted_index(batch: pa.RecordBatch) -> Columns:
    """Return each distinct shingle in the batch with the list of nodes that contain it."""
    sets = Texts.of(batch["text"])
    shingles = sets.data.view(np.int64)
    order = np.argsort(shingles)
    group_starts = np.flatnonzero(arrays.change_mask(shingles[order]))
    nodes = batch["node"].take(
        arrays.group_indices(sets.offsets, order * shingles.itemsize)
    )
    return shingles[order[group_starts]], pa.ListArray.from_arrays(
        np.append(group_starts, len(order)), nodes
    )


def _pairs_across_components(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-component pairs that share a prefix shingle and pass size and bitmap filters.

    Nodes in a shingle's largest component appear on only one side of the join, so they are never
    paired with each other.
    """
    component_stats = prefixes.groupBy("shingle", "component").agg(
        F.count("*").alias("n"), F.min("size").alias("size")
    )
    largest_component = F.max(F.struct("n", "component"))["component"].alias("largest")
    aggs = largest_component, F.min("size").alias("least"), F.count("*").alias("n")
    shared_shingles = materialize(
        component_stats.groupBy("shingle").agg(*aggs).filter(F.col("n") > 1)
    )
    probe_filter = "component != largest AND reach >= least"
    probes = materialize(
        prefixes.join(broadcast_if_small(shared_shingles), "shingle").filter(
            probe_filter
        )
    )
    bit_counts = (
        f"bit_count(a.bitmap[{word}] ^ b.bitmap[{word}])"
        for word in range(BITMAP_WORDS)
    )
    distance = F.expr(" + ".join(bit_counts))
    total_size = F.col("a.size") + F.col("b.size")
    return (
        prefixes.alias("a")
        .join(broadcast_if_small(probes).alias("b"), "shingle")
        .filter(
            "a.component != b.component AND a.size <= b.reach AND b.size <= a.reach"
        )
        .filter(
            _meets_threshold(total_size - distance, total_size + distance, threshold)
        )
        .withColumn("distance", distance)
        .selectExpr("b.node AS one", "a.node AS other", "distance")
        .distinct()
    )


def _select_representatives(sketches: DataFrame, components: DataFrame) -> DataFrame:
    doc_key = F.struct(*KEY, "doc_id")
    docs = _with_component(materialize(sketches.drop("buckets").distinct()), components)
    non_empty_docs = docs.filter(F.col("size") > 0)
    representatives = materialize(
        non_empty_docs.groupBy("component").agg(F.min(doc_key).alias("leader"))
    )
    representative_key = F.coalesce("leader", doc_key)
    return docs.join(representatives, "component", "left").select(
        *KEY,
        F.col("size").alias("n_shingles"),
        representative_key["doc_id"].alias("component_id"),
        (representative_key == doc_key).alias("kept"),
    )
