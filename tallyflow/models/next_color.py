"""Predicting a user's next color from their earlier choices."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyflow.domain.preferences import COLORS
from tallyflow.operators.ordered import KeyOrder

# Quantize shares to this many steps to bound the number of distinct training rows as the log grows.
_SHARE_STEPS = 20


def build_examples(choices: DataFrame, colors: Sequence[str] = COLORS) -> DataFrame:
    """Build an example for every choice after a user's first, with features from earlier choices.

    The features are `previous_color` and `habits`, each color's share of the user's earlier
    choices with add-one smoothing. `choices` should be materialized or cached.
    """
    color = F.col("record_value")
    one_hot = {
        f"_picks{index}": (color == name).cast("long")
        for index, name in enumerate(colors)
    }
    order = KeyOrder(choices, "record_key", "seq")
    history = order.over(order.previous(previous_color=color)).running(sums=one_hot)
    counts = [F.col(name) - indicator + 1 for name, indicator in one_hot.items()]
    shares = (
        F.round(count / sum(counts) * _SHARE_STEPS) / _SHARE_STEPS for count in counts
    )
    return history.dropna(subset="previous_color").select(
        "seq",
        "record_ts",
        "previous_color",
        color.alias("color"),
        F.array(*shares).alias("habits"),
    )


def fit_next_color(
    train_df: DataFrame, colors: Sequence[str] = COLORS
) -> LogisticRegressionModel:
    """Fit multinomial logistic regression on `build_examples` rows, grouped and weighted by count.

    One pseudo-example per color transition keeps all probabilities positive, even with no data.
    """
    color_array = F.lit(list(colors))
    prior_df = (
        train_df.sparkSession.range(1, numPartitions=1)
        .select(F.explode(color_array).alias("previous_color"))
        .withColumn("color", F.explode(color_array))
        .withColumn("habits", F.lit([1 / len(colors)] * len(colors)))
    )
    counts = (
        train_df.select(*prior_df.columns)
        .union(prior_df)
        .groupBy(*prior_df.columns)
        .count()
    )
    label = F.array_position(color_array, F.col("color")) - 1
    estimator = LogisticRegression(
        family="multinomial", weightCol="count", regParam=1e-4, tol=1e-5
    )
    return estimator.fit(_with_features(counts, colors).withColumn("label", label))


def predict_next_color(
    model: LogisticRegressionModel, examples: DataFrame, colors: Sequence[str] = COLORS
) -> DataFrame:
    """Score `build_examples` rows, returning one probability column per color, such as `p_red`."""
    probabilities = vector_to_array(F.col("probability"))
    prob_cols = (
        probabilities[index].alias(f"p_{name}") for index, name in enumerate(colors)
    )
    scored = model.transform(_with_features(examples, colors))
    return scored.select("seq", "previous_color", "color", *prob_cols)


def _with_features(df: DataFrame, colors: Sequence[str]) -> DataFrame:
    feature_cols = {}
    for index, name in enumerate(colors):
        feature_cols[f"_was{index}"] = (F.col("previous_color") == name).cast("double")
        feature_cols[f"_habit{index}"] = F.col("habits")[index]
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    return assembler.transform(df.withColumns(feature_cols))
