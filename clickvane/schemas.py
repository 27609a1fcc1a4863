"""Fixed schemas of the clickstream data. Nothing is inferred from the data."""

from __future__ import annotations

from pyspark.sql import types as T

STRING_MAP = T.MapType(T.StringType(), T.StringType())

# One tracking event inside an envelope.
RAW_EVENT = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("properties", STRING_MAP),
    T.StructField("timestamp", T.StringType()),
])

# Name of the field that receives the text of a message or line that failed to parse.
CORRUPT = "_corrupt_record"

# One tracking envelope: an account, a list of events and a shared context.
ENVELOPE = T.StructType([
    T.StructField("account", T.StringType()),
    T.StructField("context", STRING_MAP),
    T.StructField("events", T.ArrayType(RAW_EVENT)),
])

# Context keys copied onto every flat event, by flat column name.
CONTEXT_FIELDS = {
    "userAgent": "userAgent",
    "ipaddress": "ipaddress",
    "userId": "userId",
    "visitorId": "visitorId",
    "referer": "referer",
}

# Event property keys lifted into flat columns; note the colon in the product-view flag.
PROPERTY_FIELDS = {
    "pageName": "pageName",
    "siteSections": "siteSections",
    "coreProductView": "core:productView",
    "category": "category",
    "subCategory": "subCategory",
    "genre": "genre",
    "genreId": "genreId",
    "products": "products",
}

# The 16 columns of a flat event, in declaration order.
FLAT_EVENT_COLUMNS = [
    "userAgent", "ipaddress", "serverTimestamp", "pageName", "userId", "visitorId",
    "siteSections", "coreProductView", "category", "subCategory", "genre", "genreId",
    "products", "host", "genreIdDetail", "referer",
]

FLAT_EVENT = T.StructType([
    T.StructField(c, T.LongType() if c == "serverTimestamp" else T.StringType())
    for c in FLAT_EVENT_COLUMNS
])

# Archive lines are parsed with every field as text, so that a value of an unexpected JSON
# type never marks a whole line corrupt, and the timestamp is checked separately.
ARCHIVE_LINE_TEXT = T.StructType(
    [T.StructField(c, T.StringType()) for c in FLAT_EVENT_COLUMNS]
    + [T.StructField(CORRUPT, T.StringType())]
)

# Raw records of the message log, named as in the tracking_messages table.
MESSAGE = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("record_ts", T.TimestampType()),
])

PERSON = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("date", T.LongType()),
])

OCCUPATION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("occupationName", T.StringType()),
])

DOCUMENT = T.StructType([
    T.StructField("doc_key", T.StringType()),
    T.StructField("body", T.StringType()),
])

GENRE_COUNTS = T.StructType([
    T.StructField("genreId", T.StringType()),
    T.StructField("genre", T.StringType()),
    T.StructField("cnt", T.LongType()),
])
