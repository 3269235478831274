"""A test double for a topic. It replaces only the two calls into Spark's connector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.sources.broker import Topic
from tallyflow.sources.outputs import Log

MESSAGE_SCHEMA = (
    "key BINARY, value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


class FolderTopic(Topic):
    """A topic that stores messages in the directory `<servers>/<name>`, with synthetic offsets."""

    def messages(self, spark: SparkSession) -> Log:
        return Log(spark, f"{self.servers}/{self.name}", MESSAGE_SCHEMA)

    def consume(self, spark: SparkSession) -> DataFrame:
        return self.messages(spark).stream()

    def produce(self, messages: DataFrame) -> None:
        log = self.messages(messages.sparkSession)
        offset = F.monotonically_increasing_id() + (log.next_version() << 44)
        metadata_columns = {
            "partition": F.lit(0),
            "offset": offset,
            "timestamp": F.current_timestamp(),
        }
        log.append(messages.withColumns(metadata_columns).to(log.schema))
