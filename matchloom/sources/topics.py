"""I/O helpers for Kafka and file-backed topics.

A location of the form `kafka://host:port,host:port` requires the spark-sql-kafka package. Any other location is a
folder with one subfolder per topic, holding Parquet files with the same columns as Spark's Kafka source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)
MESSAGE_COLUMNS = ("key", "value", "partition", "offset", "timestamp")
MAX_PARTITIONS = 4_096

_KAFKA = "kafka://"


def read_topic(
    spark: SparkSession,
    location: str,
    topic: str,
    streaming: bool = False,
    **options: str,
) -> DataFrame:
    """Read a topic from the earliest offset as `log_offset`, `logged_at`, `key`, `value`, `partition` and `offset`.

    `log_offset` is unique in the topic and increases within a partition. There is no ordering across partitions, so a
    multi-partition topic must be keyed by its consumer's grouping key. Reads fail if a topic exceeds `MAX_PARTITIONS`.
    """
    reader = (spark.readStream if streaming else spark.read).options(**options)
    if location.startswith(_KAFKA):
        kafka_options = {
            "kafka.bootstrap.servers": location.removeprefix(_KAFKA),
            "subscribe": topic,
        }
        messages = (
            reader.format("kafka")
            .options(startingOffsets="earliest", **kafka_options)
            .load()
        )
    else:
        messages = (
            reader.schema(MESSAGE_SCHEMA)
            .option("recursiveFileLookup", True)
            .parquet(f"{location}/{topic}")
        )
    limit_error = f"raise_error('a topic may have at most {MAX_PARTITIONS} partitions')"
    return messages.selectExpr(
        f"`offset` * {MAX_PARTITIONS} + IF(`partition` < {MAX_PARTITIONS}, `partition`, {limit_error}) AS log_offset",
        "TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, unix_micros(`timestamp`) * 0.000001) AS logged_at",
        "key",
        "value",
        "`partition`",
        "`offset`",
    )


def send_to_kafka(messages: DataFrame, location: str, **options: str) -> None:
    """Send rows of `topic`, `key` and `value` to Kafka with at-least-once delivery.

    Rows with a `log_offset` are sent in offset order per key, as compacted topics require. Ordering is only guaranteed
    per producer, so a single task sends all messages for a key, streaming them from a sort that can spill to disk.
    """
    if not location.startswith(_KAFKA):
        raise ValueError(f"not a Kafka location: {location}")
    writer = (
        sort_by_key_and_offset(messages)
        .select("topic", "key", "value")
        .write.format("kafka")
        .options(**options)
    )
    writer.option("kafka.bootstrap.servers", location.removeprefix(_KAFKA)).save()


def sort_by_key_and_offset(messages: DataFrame) -> DataFrame:
    """Repartition by topic and key, and sort each partition by offset. Messages missing a key or offset are unordered."""
    if "log_offset" not in messages.columns:
        return messages
    partition_key = F.expr(
        "IF(key IS NULL OR log_offset IS NULL, xxhash64(value), xxhash64(topic, key))"
    )
    return messages.repartition(partition_key).sortWithinPartitions("log_offset")


def to_raw_records(messages: DataFrame, topic: str) -> DataFrame:
    """Convert a topic's messages to the decoding job's input schema."""
    return messages.select(
        F.col("log_offset").alias("record_id"),
        F.lit(topic).alias("source_name"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_bytes"),
    )


def get_earliest_records(df: DataFrame, count: int = 10) -> DataFrame:
    """Return the first `count` records by `log_offset`.

    The offset column is queried on its own first, so that the scan of the wide columns can skip almost all files.
    """
    offsets = [
        row.log_offset
        for row in df.select("log_offset").orderBy("log_offset").take(count)
    ]
    return (
        df.filter(F.col("log_offset") <= max(offsets, default=0))
        .orderBy("log_offset")
        .limit(count)
    )
