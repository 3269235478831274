"""Topic modeling for a text log, with a topic distribution for each feed (record key).

Terms are hashed into a fixed number of features, so every term is used regardless of vocabulary
size and no vocabulary is collected. Stop words are down-weighted by inverse document frequency.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyflow.models.allocation import fit_lda, infer_topic_distributions
from tallyflow.operators.ordered import KeyOrder
from tallyflow.sources.scratch import materialize

_TERM = r"[\p{L}\p{M}\p{N}]+"
# The model size, and therefore the broadcast size, is this many features times the topic count.
FEATURES = 1 << 16


@dataclass(frozen=True, eq=False)
class SubjectModel:
    """A latent Dirichlet allocation (LDA) topic model over hashed TF-IDF features."""

    steps: PipelineModel
    # One row per feature and one column per topic.
    weights: np.ndarray

    def save(self, path: str) -> None:
        self.steps.save(path)
        _weights_to_df(SparkSession.active(), self.weights).write.parquet(
            f"{path}/weights"
        )

    @classmethod
    def load(cls, path: str) -> "SubjectModel":
        """Load a saved model, or a saved pipeline whose last stage is MLlib's `LDA`."""
        hashing_tf, idf_model, *lda_stages = PipelineModel.load(path).stages
        if lda_stages:
            weights = lda_stages[0].topicsMatrix().toArray()
        else:
            weights_table = (
                SparkSession.active().read.parquet(f"{path}/weights").toArrow()
            )
            weights = np.stack(weights_table.sort_by("feature")["weights"].to_numpy())
        return cls(PipelineModel([hashing_tf, idf_model]), weights)

    def leading_words(self, passages: DataFrame, top_n: int = 10) -> DataFrame:
        """Return each topic's top terms in `passages` as ranked, space-separated `leading_words`.

        A feature's weight is scaled by its log lift over the mean across topics. Each feature is
        labeled with its most frequent term, which is scored by its share of that weight.
        """
        dim = len(self.weights)
        counts = (
            passages.select(F.explode("terms").alias("word")).groupBy("word").count()
        )
        # `HashingTF` buckets numbers with the same hash function as `hash`.
        labels = counts.groupBy(
            F.pmod(F.hash(F.xxhash64("word")), F.lit(dim)).alias("feature")
        ).agg(
            F.max(F.struct("count", "word"))["word"].alias("word"),
            (F.max("count") / F.sum("count")).alias("part"),
        )
        normalized = _weights_to_df(
            passages.sparkSession, self.weights / self.weights.sum(axis=0)
        )
        weights = normalized.select(
            "feature", F.posexplode("weights").alias("subject", "weight")
        )
        log_lift = F.log("weight") - F.log(
            F.avg("weight").over(Window.partitionBy("feature"))
        )
        window = Window.partitionBy("subject").orderBy(
            -F.col("weight") * F.col("part"), "word"
        )
        ranked_words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
        return (
            materialize(weights.withColumn("weight", F.col("weight") * log_lift))
            .join(labels, "feature")
            .withColumn("place", F.row_number().over(window))
            .filter(F.col("place") <= top_n)
            .groupBy("subject")
            .agg(F.array_join(ranked_words, " ").alias("leading_words"))
        )

    def feed_mixes(self, passages: DataFrame) -> DataFrame:
        """Return each topic's `share` of the terms in each `feed`, omitting zero-weight feeds."""
        documents = self.steps.transform(_with_term_ids(passages)).select(
            "feed", F.array_size("terms").alias("length"), "features"
        )
        weights = (
            infer_topic_distributions(documents, self.weights)
            .select("feed", "length", F.posexplode("mix").alias("subject", "part"))
            .groupBy("feed", "subject")
            .agg(F.sum(F.col("part") * F.col("length")).alias("weight"))
        )
        share = F.try_divide("weight", F.sum("weight").over(Window.partitionBy("feed")))
        return weights.select("feed", "subject", share.alias("share")).dropna(
            subset="share"
        )


def tokenize_lines(lines: DataFrame) -> DataFrame:
    """Return each line's `feed` and lowercase `terms`, with punctuation removed."""
    terms = F.regexp_extract_all(F.lower("record_value"), F.lit(_TERM), 0).alias(
        "terms"
    )
    non_null_df = lines.dropna(subset="record_value")
    return non_null_df.select("seq", F.col("record_key").alias("feed"), terms)


def pool_passages(lines: DataFrame, lines_per_passage: int = 20) -> DataFrame:
    """Concatenate a feed's consecutive lines into passages, as one line has little topic signal.

    Lines with a null feed are not pooled. `lines` is the output of `tokenize_lines` and should be
    materialized or cached.
    """
    ranked = KeyOrder(lines.dropna(subset="feed"), "feed", "seq").running(
        sums={"place": F.lit(1)}
    )
    passages = ranked.groupBy("feed", F.ceil(F.col("place") / lines_per_passage)).agg(
        F.flatten(F.collect_list("terms")).alias("terms")
    )
    unkeyed_lines = lines.filter(F.col("feed").isNull())
    return passages.select("feed", "terms").union(unkeyed_lines.select("feed", "terms"))


def fit_topic_model(
    passages: DataFrame,
    num_topics: int = 12,
    num_passes: int = 10,
    seed: int = 1,
    num_features: int = FEATURES,
) -> SubjectModel | None:
    """Fit on the full corpus in every pass. Return None if fewer than two passages have terms."""
    non_empty_df = _with_term_ids(passages).filter(F.array_size("terms") > 0)
    if non_empty_df.limit(2).count() < 2:
        return None
    hashing_tf = HashingTF(
        inputCol="term_ids", outputCol="counts", numFeatures=num_features
    )
    counts = hashing_tf.transform(non_empty_df)
    idf_model = IDF(inputCol="counts", outputCol="features").fit(counts)
    weights = fit_lda(
        idf_model.transform(counts), num_features, num_topics, num_passes, seed
    )
    return SubjectModel(PipelineModel([hashing_tf, idf_model]), weights)


def _weights_to_df(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    table = pa.table({"feature": np.arange(len(weights)), "weights": list(weights)})
    return spark.createDataFrame(table)


def _with_term_ids(passages: DataFrame) -> DataFrame:
    return passages.withColumn(
        "term_ids", F.transform("terms", lambda term: F.xxhash64(term))
    )
