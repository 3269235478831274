"""Algorithms on undirected graphs represented as edge lists with `source` and `target` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.session import get_hot_key_threshold
from tallyflow.sources.scratch import cached, materialize

# Checkpoint interval: limits how many iterations are recomputed if an executor is lost.
_ITERATIONS_PER_TABLE = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a `component` ID, which is one of that component's nodes.

    Each iteration contracts every node into the node with the lowest hash among itself and its
    neighbors, using a new seed. The graph shrinks geometrically, so even a very long chain needs
    few iterations (Bögeholz et al., "In-database connected component analysis", 2020).
    Once at most `spark.tallyflow.hotKeyRows` edges remain, a single task runs union-find on them.

    Both sides of every join are materialized tables, so Spark can broadcast one if its measured
    size allows, and can otherwise split the skewed partition of a high-degree node.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions = []
    while edges.count() > get_hot_key_threshold(edges.sparkSession):
        contractions.append(materialize(_contract_nodes(edges, seed=len(contractions))))
        edges = materialize(_deduplicate_edges(_relabel(edges, contractions[-1])))

    components = materialize(_union_find_components(edges))
    while contractions:
        root_mapping = components.toDF("component", "_root")
        root = F.coalesce("_root", "component").alias("component")
        joined = contractions.pop().join(root_mapping, "component", "left")
        components = materialize(joined.select("node", root))
    return components


def weighted_page_rank(
    edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the `strength` and PageRank `score` of each non-isolated `node`.

    An edge's weight is its number of occurrences in either direction, and a node's strength is the
    sum of its edge weights. Scores are initialized uniformly and always sum to 1.

    Edges are partitioned once, with those of high-degree nodes salted across several shards.
    After that, only scores are shuffled.
    """
    num_shards = F.ceil(F.count("*") / get_hot_key_threshold(edges.sparkSession)).alias(
        "shards"
    )
    node_aggs = [F.sum("weight").alias("strength"), num_shards]
    weights = (
        _normalize_edges(edges)
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    directed_edges = materialize(_symmetrize_edges(weights, "weight"))
    nodes = materialize(directed_edges.groupBy("node").agg(*node_aggs))
    uniform_score = 1 / max(nodes.count(), 1)

    shard = F.pmod(F.xxhash64("neighbor"), "shards").alias("shard")
    salted = directed_edges.join(nodes, "node").select(
        "node", shard, "neighbor", "weight"
    )
    all_shards = F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")
    unit_contrib = (F.col("score") / F.col("strength")).alias("offer")
    score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("offer") * F.col("weight")
    )

    scores = nodes.withColumn("score", F.lit(uniform_score))
    with cached(
        salted.repartition("node", "shard").sortWithinPartitions("node", "shard")
    ) as links:
        # Populate the cache first; until then, the optimizer does not know its partitioning.
        links.count()
        for iteration in range(1, iterations + 1):
            joined = links.join(
                scores.select("node", all_shards, unit_contrib), ["node", "shard"]
            )
            by_neighbor = joined.groupBy(F.col("neighbor").alias("node"))
            scores = by_neighbor.agg(*node_aggs, score.alias("score"))
            if iteration % _ITERATIONS_PER_TABLE == 0 or iteration == iterations:
                scores = materialize(scores)
    return scores.drop("shards")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and order each edge's endpoints so that `source` < `target`."""
    return edges.filter(F.col("source") != F.col("target")).select(
        F.least("source", "target").alias("source"),
        F.greatest("source", "target").alias("target"),
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return _normalize_edges(edges).distinct()


def _symmetrize_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    endpoints = F.stack(F.lit(2), "source", "target", "target", "source")
    return edges.select(endpoints.alias("node", "neighbor"), *extra_cols)


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    node_key, neighbor_key = (
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("lot"), F.col(endpoint).alias("id")
        )
        for endpoint in ("node", "neighbor")
    )
    representative = F.min(F.least(node_key, neighbor_key))["id"]
    return (
        _symmetrize_edges(edges).groupBy("node").agg(representative.alias("component"))
    )


def _relabel(edges: DataFrame, contraction: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        labeled = edges.join(contraction.toDF(endpoint, "_label"), endpoint)
        edges = labeled.drop(endpoint).withColumnRenamed("_label", endpoint)
    return edges


def _union_find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components with union-find in a single task. The graph must be small."""

    def union_find(batches):
        import pyarrow as pa

        parents = {}

        def find_root(node):
            while parents.setdefault(node, node) != node:
                parents[node] = node = parents[parents[node]]
            return node

        for batch in batches:
            for source, target in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                parents[find_root(source)] = find_root(target)
        if parents:
            columns = {
                "node": list(parents),
                "component": [find_root(node) for node in parents],
            }
            id_type = batch.schema.types[0]
            yield pa.record_batch(
                {name: pa.array(ids, id_type) for name, ids in columns.items()}
            )

    id_type = edges.schema["source"].dataType.simpleString()
    return edges.coalesce(1).mapInArrow(
        union_find, f"node {id_type}, component {id_type}"
    )
