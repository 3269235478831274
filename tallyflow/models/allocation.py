"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

In each pass, tasks infer every document's topic distribution and Spark sums the expected counts per
feature and topic. Only the features-by-topics matrix is collected to the driver. MLlib's `LDA` runs
the same steps one document at a time; here they are vectorized over documents of similar length.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyflow.sources.scratch import cached

DOC_CONCENTRATION = 0.1
LEARNING_OFFSET = 0.01
LEARNING_DECAY = 0.51
# A document has converged once the mean absolute change in its topic weights is at most this.
TOLERANCE = 1e-3
# Approximate number of sparse vector entries per block of documents.
_BLOCK_ENTRIES = 1 << 17
# Up to this weight per topic, float32 rounding error is well below `TOLERANCE`.
_MAX_FLOAT32_WEIGHT = 500


def fit_lda(
    documents: DataFrame, num_features: int, num_topics: int, num_passes: int, seed: int
) -> np.ndarray:
    """Fit LDA on sparse `features` vectors and return the features-by-topics weight matrix."""
    entries = documents.select(*_entries())
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    # Long documents cost far more than short ones, so repartition evenly to avoid skew.
    num_partitions = parallelism * -(
        -max(entries.rdd.getNumPartitions(), 1) // parallelism
    )
    weights = np.random.default_rng(seed).gamma(
        100, 1 / 100, (num_features, num_topics)
    )
    with cached(entries.repartition(num_partitions)) as repartitioned:
        for iteration in range(1, num_passes + 1):
            learning_rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
            estimate = _expected_counts(repartitioned, weights) + 1 / num_topics
            weights = (1 - learning_rate) * weights + learning_rate * estimate
    return weights


def infer_topic_distributions(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """Replace `features` with the topic distribution `mix` (all 0 for zero-weight documents)."""
    passthrough_df = documents.drop("features")
    cols = passthrough_df.columns
    solve = _make_solver()
    broadcast_weights = documents.sparkSession.sparkContext.broadcast(weights)

    def add_distributions(batches):
        for batch, distributions in solve(batches, broadcast_weights.value):
            offsets = np.arange(
                0, distributions.size + 1, distributions.shape[1], dtype=np.int32
            )
            mix_array = pa.ListArray.from_arrays(offsets, distributions.ravel())
            yield pa.record_batch(
                [*batch.select(cols).columns, mix_array], [*cols, "mix"]
            )

    schema = passthrough_df.withColumn("mix", F.lit(None).cast("array<double>")).schema
    return documents.select(*cols, *_entries()).mapInArrow(add_distributions, schema)


def _entries() -> list[Column]:
    vector = F.unwrap_udt("features")
    return [vector["indices"].alias("_indices"), vector["values"].alias("_values")]


def _expected_counts(entries: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Return the expected count per feature and topic, summed over all documents."""
    topic_cols = [f"subject_{topic}" for topic in range(weights.shape[1])]
    solve = _make_solver()
    broadcast_weights = entries.sparkSession.sparkContext.broadcast(weights)

    def accumulate_counts(batches):
        counts = np.zeros(broadcast_weights.value.shape[::-1])
        for _ in solve(batches, broadcast_weights.value, counts):
            pass
        active = np.flatnonzero(counts.any(axis=0))
        yield pa.record_batch(
            [active, *(row[active] for row in counts)], ["feature", *topic_cols]
        )

    schema = ", ".join(["feature BIGINT", *(f"{name} DOUBLE" for name in topic_cols)])
    sums = (F.sum(name).alias(name) for name in topic_cols)
    totals = (
        entries.mapInArrow(accumulate_counts, schema)
        .groupBy("feature")
        .agg(*sums)
        .toArrow()
    )
    broadcast_weights.destroy()
    result = np.zeros_like(weights)
    result[totals["feature"].to_numpy()] = np.column_stack(
        [totals[name] for name in topic_cols]
    )
    return result


def _make_solver() -> Callable:
    """Build the per-task solver as a closure, so executors do not need this package installed."""

    def exp_digamma(x):
        y = x + 3.5
        inverse_square = 1 / (y * y)
        series = 1 / 24 - inverse_square * (
            37 / 5760 - inverse_square * (10313 / 2903040)
        )
        return (y + series / y) * np.exp(
            -1 / x - 1 / (x + 1) - 1 / (x + 2) - 1 / (x + 3)
        )

    def iter_blocks(batch):
        """Yield row numbers and zero-padded entries for blocks of similar-length documents."""
        indices, values = (
            batch[name].flatten().to_numpy() for name in ("_indices", "_values")
        )
        lengths = batch["_indices"].value_lengths().to_numpy()
        offsets = np.cumsum(lengths) - lengths
        buckets = np.ceil(np.log2(np.maximum(lengths, 16))).astype(int) * (lengths > 0)
        for power in np.unique(buckets[buckets > 0]):
            members = np.flatnonzero(buckets == power)
            block_size = max(_BLOCK_ENTRIES >> power, 1)
            for rows in np.array_split(members, -(-len(members) // block_size)):
                positions = np.arange(lengths[rows].max())
                is_entry = positions < lengths[rows, None]
                flat_positions = (offsets[rows, None] + positions) * is_entry
                yield rows, indices[flat_positions], values[flat_positions] * is_entry

    def infer_gamma(beta, values):
        """Iterate each document's topic weights (gamma) to convergence.

        `beta` holds each entry's weight under each topic. Momentum builds while successive
        updates point in the same direction, which greatly reduces the number of iterations.
        """
        result = np.empty(beta.shape[:2], beta.dtype)
        rows, active = np.arange(len(beta)), np.ones(len(beta), bool)
        gamma = lookahead = np.ones_like(result)
        streak = np.zeros(len(beta), beta.dtype)
        while len(rows):
            theta, prev_gamma = exp_digamma(lookahead), gamma
            scaled = values / (theta[:, None] @ beta)[:, 0]
            gamma = DOC_CONCENTRATION + theta * (beta @ scaled[:, :, None])[:, :, 0]
            step = gamma - lookahead
            delta = gamma - prev_gamma
            streak = (streak + 1) * (np.einsum("ij,ij->i", step, delta) > 0)
            momentum = np.maximum(streak - 1, 0) / (streak + 2)
            lookahead = np.maximum(
                gamma + momentum[:, None] * delta, (gamma + DOC_CONCENTRATION) / 2
            )
            above_tolerance = (
                np.einsum("ij->i", np.abs(step)) > TOLERANCE * gamma.shape[1]
            )
            if (converged := active & ~above_tolerance).any():
                result[rows[converged]] = gamma[converged]
                active &= above_tolerance
                if np.count_nonzero(active) < 0.7 * len(rows):
                    state = (rows, beta, values, gamma, lookahead, streak, active)
                    rows, beta, values, gamma, lookahead, streak, active = [
                        x[active] for x in state
                    ]
        return result

    def solve(batches, weights, counts=None):
        """Yield each batch with its topic distributions; add to the topics-by-features `counts`."""
        full_beta = (exp_digamma(weights) / exp_digamma(weights.sum(axis=0))).astype(
            np.float32
        )
        num_features, num_topics = weights.shape
        for batch in batches:
            distributions = np.zeros((batch.num_rows, num_topics))
            for rows, indices, values in iter_blocks(batch):
                totals = values.sum(axis=1, keepdims=True)
                if totals.max() <= _MAX_FLOAT32_WEIGHT * num_topics:
                    values = values.astype(np.float32)
                beta = (
                    full_beta.take(indices, axis=0)
                    .transpose(0, 2, 1)
                    .astype(values.dtype, "C")
                )
                gamma = infer_gamma(beta, values)
                distributions[rows] = (
                    gamma / gamma.sum(1, np.float64, keepdims=True) * (totals > 0)
                )
                if counts is not None:
                    theta = exp_digamma(gamma)
                    beta *= values[:, None] / (theta[:, None] @ beta)
                    for topic, row in enumerate(counts):
                        contributions = beta[:, topic] * theta[:, topic, None]
                        row += np.bincount(
                            indices.ravel(), contributions.ravel(), num_features
                        )
            yield batch, distributions

    return solve
