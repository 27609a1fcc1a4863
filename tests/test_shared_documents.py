"""Documents with several writers."""

import json

from clickvane.operators import statistics
from clickvane.plans import documents, tracking
from conftest import data_dir


def test_no_writer_undoes_another(spark):
    tables = data_dir("sf0.001")
    found = dict(map(tuple, documents.concurrent_publish(spark, tables).collect()))
    counts = statistics.drop_missing_keys(tracking.all_view_counts(spark, tables))
    assert found.pop("REAL_TOTAL_COUNT") == statistics.totals_document(counts).first()["body"]
    stored = dict(map(tuple, spark.read.parquet(f"{tables}/doc_store.parquet").select("doc_key", "body").collect()))
    stored.pop("REAL_TOTAL_COUNT")
    assert found == stored
