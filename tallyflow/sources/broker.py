"""Kafka source and sink for record logs. Requires Spark's `spark-sql-kafka-0-10` package."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyflow.functions.wire import decode_long, encode_long
from tallyflow.operators.ordered import KeyOrder
from tallyflow.session import get_hot_key_threshold
from tallyflow.sources.scratch import materialize

SEQ_HEADER = "seq"
MAX_PARTITIONS = 2**16
# Assumed message size for converting a byte limit to the connector's per-batch message limit.
_BYTES_PER_MESSAGE = 256

# Idempotent producer settings, so that retries neither duplicate nor reorder messages.
_PRODUCER_OPTIONS = {"kafka.enable.idempotence": "true", "kafka.acks": "all"}


@dataclass(frozen=True)
class Topic:
    """A Kafka topic with its bootstrap servers and extra Spark connector options."""

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def parse(cls, url: str) -> "Topic":
        """Parse a URL of the form `kafka://host:port[,host:port]/name[?option=value&...]`."""
        parts = urlsplit(url)
        name = parts.path.strip("/")
        if parts.scheme != "kafka" or not parts.netloc or not name:
            raise ValueError(f"expected kafka://host:port/topic, got {url!r}")
        return cls(parts.netloc, name, dict(parse_qsl(parts.query)))

    @property
    def consumer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
            "kafka.isolation.level": "read_committed",
            **self.options,
        }

    @property
    def producer_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            **_PRODUCER_OPTIONS,
            **self.options,
        }

    def stream(self, spark: SparkSession, batch_bytes: int | None = None) -> DataFrame:
        """Stream text records from the earliest offset, unless resuming from a checkpoint."""
        if batch_bytes is None:
            return from_messages(self.consume(spark))
        rate_limit = {
            "maxOffsetsPerTrigger": str(max(batch_bytes // _BYTES_PER_MESSAGE, 1))
        }
        return replace(self, options={**rate_limit, **self.options}).stream(spark)

    def send(self, records: DataFrame) -> None:
        """Publish stored records at least once. Without a `seq` column, keys must be unique.

        Each key's records are sent in `seq` order. To avoid loading an entire hot key into one
        task, they are sent in sequential chunks of up to `spark.tallyflow.hotKeyRows` per key.
        """
        if "seq" not in records.columns:
            self.produce(to_messages(records))
            return
        ranked = KeyOrder(records, "record_key", "seq").running(
            sums={"_place": F.lit(1)}
        )
        chunk_expr = F.floor(
            (F.col("_place") - 1) / get_hot_key_threshold(records.sparkSession)
        )
        chunks = materialize(
            ranked.withColumn("turn", chunk_expr), partition_by=["turn"]
        )
        for chunk_id in range((chunks.agg(F.max("turn")).first()[0] or 0) + 1):
            chunk = chunks.filter(F.col("turn") == chunk_id).repartition("record_key")
            self.produce(to_messages(chunk.sortWithinPartitions("seq")))

    def consume(self, spark: SparkSession) -> DataFrame:
        """Return a streaming DataFrame of raw Kafka messages."""
        return spark.readStream.format("kafka").options(**self.consumer_options).load()

    def produce(self, messages: DataFrame) -> None:
        """Write raw Kafka messages to the topic."""
        messages.write.format("kafka").options(**self.producer_options).save()


def to_messages(records: DataFrame) -> DataFrame:
    """Convert records to the Kafka sink schema. Any `seq` becomes a header for deduplication."""
    columns = [
        F.col(f"record_{name}").cast("binary").alias(name) for name in ("key", "value")
    ]
    if "seq" in records.columns:
        header = F.struct(
            F.lit(SEQ_HEADER).alias("key"), encode_long(F.col("seq")).alias("value")
        )
        columns.append(F.array(header).alias("headers"))
    return records.select(*columns)


def from_messages(messages: DataFrame) -> DataFrame:
    """Convert Kafka messages to text records, replacing invalid UTF-8 with U+FFFD.

    If the `seq` header is missing, `seq` is derived from the offset and partition. It is then
    unique within the topic but reflects order only within a partition. Either all of a topic's
    producers should set the header, or none should.
    """
    headers = F.filter("headers", lambda header: header["key"] == SEQ_HEADER)
    header_seq = decode_long(F.try_element_at(headers, F.lit(-1))["value"])
    offset_seq = F.col("offset") * MAX_PARTITIONS + F.col("partition")
    return messages.select(
        F.coalesce(header_seq, offset_seq).alias("seq"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("record_key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("record_value"),
        F.col("timestamp").alias("record_ts"),
    )
