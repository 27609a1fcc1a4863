"""The tracking message log.

Downstream operators take the columns of the ``tracking_messages`` table: ``kafka_partition,
kafka_offset, topic, msg_key, value, record_ts``. The Kafka source is renamed to match, and a
folder of Parquet or JSON files with those columns stands in for it offline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickvane.schemas import MESSAGE

RECORD_KEY = ["kafka_partition", "kafka_offset"]


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the message schema."""
    return df.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        "topic",
        F.col("key").alias("msg_key"),
        "value",
        F.col("timestamp").alias("record_ts"),
    )


def kafka_stream(spark: SparkSession, brokers: str, topic: str,
                 starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
                 options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to one topic. A new query starts at ``starting_offsets``; a restarted one
    resumes from the offsets recorded in its checkpoint. Records that the log no longer has stop
    the job, unless ``options`` sets ``failOnDataLoss`` to false."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return from_kafka_columns(reader.load())


def file_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder or glob of message files read as a stream with the fixed message schema.

    New files are picked up in modification order; positions are recorded in the query's
    checkpoint, so a restart resumes after the last committed file.
    """
    reader = spark.readStream.schema(MESSAGE).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per log position.

    Redelivered copies share partition and offset and are identical rows, so ``distinct``
    keeps exactly one per position; it plans as a keys-only hash aggregation, with no sort.
    """
    return messages.distinct()
