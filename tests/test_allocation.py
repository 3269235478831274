"""Test LDA topic modeling on synthetic documents against MLlib and the algorithm's invariants."""

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from tallyflow.models import allocation
from tests.support import collect_sorted_rows, with_settings

FEATURES, SUBJECTS = 120, 3


@pytest.fixture
def counts():
    """Return term counts for single-topic documents of varying length, one huge and one empty."""
    rng = np.random.default_rng(4)
    term_counts = np.zeros((60, FEATURES))
    for i, row in enumerate(term_counts[1:]):
        np.add.at(row, i % SUBJECTS * 40 + rng.integers(40, size=8 + 3 * i), 1)
    term_counts[-1] *= 1000
    return term_counts


def create_documents_df(spark, counts):
    vectors = (
        Vectors.sparse(FEATURES, np.flatnonzero(row), row[row > 0]) for row in counts
    )
    return spark.createDataFrame(list(enumerate(vectors)), ["id", "features"])


def test_topic_distributions_match_mllib_for_same_topics(spark, counts):
    lda = LDA(k=SUBJECTS, seed=1, maxIter=5, subsamplingRate=1.0, learningOffset=0.01)
    lda.setDocConcentration([allocation.DOC_CONCENTRATION]).setOptimizeDocConcentration(
        False
    )
    model = lda.fit(create_documents_df(spark, counts[:-1]).coalesce(1))
    docs_df = create_documents_df(spark, counts)
    expected = [
        row.topicDistribution for row in model.transform(docs_df).sort("id").collect()
    ]
    actual = collect_sorted_rows(
        allocation.infer_topic_distributions(docs_df, model.topicsMatrix().toArray())
    )
    assert np.array([distribution for _, distribution in actual]) == pytest.approx(
        np.array(expected), abs=0.01
    )


def test_single_iteration_counts_each_token_once(spark, counts):
    docs_df = create_documents_df(spark, counts)
    initial_topics, updated_topics = (
        allocation.fit_lda(docs_df, FEATURES, SUBJECTS, n, 1) for n in (0, 1)
    )
    learning_rate = (allocation.LEARNING_OFFSET + 1) ** -allocation.LEARNING_DECAY
    term_topic_counts = (
        updated_topics - (1 - learning_rate) * initial_topics
    ) / learning_rate - 1 / SUBJECTS
    assert term_topic_counts.sum(axis=1) == pytest.approx(counts.sum(axis=0), rel=1e-5)


def test_topics_are_independent_of_batching_and_partitioning(spark, counts):
    docs_df = create_documents_df(spark, counts[:-1])
    batched_topics = allocation.fit_lda(docs_df, FEATURES, SUBJECTS, 2, 1)
    with with_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        unbatched_topics = allocation.fit_lda(
            docs_df.repartition(3), FEATURES, SUBJECTS, 2, 1
        )
    assert unbatched_topics == pytest.approx(batched_topics, abs=0.02)
