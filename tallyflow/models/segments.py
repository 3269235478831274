"""Account segmentation by transaction frequency, size and direction."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = ("activity", "magnitude", "outflow")


def account_features(transactions: DataFrame) -> DataFrame:
    """Compute ln(1 + count), ln(1 + mean absolute `amount`) and the withdrawal share per `name`."""
    transaction_count = F.count("*")
    return transactions.groupBy("name").agg(
        F.log1p(transaction_count).alias("activity"),
        F.log1p(F.sum(F.abs("amount")).cast("double") / transaction_count).alias(
            "magnitude"
        ),
        (F.count_if(F.col("amount") < 0) / transaction_count).alias("outflow"),
    )


def fit_segments(
    features: DataFrame, num_segments: int = 5, seed: int = 0
) -> PipelineModel:
    """Fit k-means on features scaled to unit variance. Requires at least one account."""
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled"),
        KMeans(
            featuresCol="_scaled",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            maxIter=100,
            tol=0.005,
            # The default solver fails when there are fewer distinct accounts than segments.
            solver="row",
        ),
    ]
    return Pipeline(stages=stages).fit(features)


def assign_segments(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Add a `segment` column with each account's nearest cluster."""
    return model.transform(features).select(*features.columns, "segment")
