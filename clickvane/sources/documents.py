"""The document store: JSON bodies under unique keys.

The default backend is a Parquet table partitioned by ``doc_key``. Writing a document with
dynamic partition overwrite replaces exactly that key's partition, which makes every write an
idempotent upsert that leaves other documents untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

STORE_SCHEMA = T.StructType([
    T.StructField("body", T.StringType()),
    T.StructField("doc_key", T.StringType()),
])

ENTRY = T.StructType([
    T.StructField("eventName", T.StringType()),
    T.StructField("count", T.StringType()),
])


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """All documents as ``doc_key, body``."""
    return spark.read.schema(STORE_SCHEMA).parquet(path).select("doc_key", "body")


def upsert(documents: DataFrame, path: str) -> None:
    """Replace each given document whole, and create it when absent.

    No row means no change. Rewriting the same documents leaves the store as it was.
    """
    (documents.select("body", "doc_key")
     .write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("doc_key")
     .parquet(path))


def document_entries(store: DataFrame, doc_key: str = "meta") -> DataFrame:
    """The entries of a keyed count document as ``eventId, eventName, count`` rows.

    No row when the document is absent or its body is not a JSON object. A member that is not an
    object is an entry with null fields.
    """
    body = F.from_json(F.col("body"), T.MapType(T.StringType(), T.StringType()))
    return (store.where(F.col("doc_key") == doc_key)
            .select(F.explode(body).alias("eventId", "text"))
            .select("eventId", F.from_json("text", ENTRY).alias("entry"))
            .select("eventId", F.col("entry.eventName").alias("eventName"),
                    F.col("entry.count").alias("count")))
