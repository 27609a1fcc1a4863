"""Each query against its DuckDB reference SQL, on the small scale and on the odd tables."""

import pytest

from clickvane.plans import archive, pairs, persons, tokens, tracking, user_code, visitors
from conftest import data_dir
from oracle import duck, duck_rows, spark_rows

CASES = {
    "total_counts": (archive.total_counts, archive.TOTAL_COUNTS_SQL),
    "full_genre_totals": (archive.full_genre_totals, archive.TOTAL_COUNTS_SQL),
    "archive_scan": (archive.archive_scan, archive.ARCHIVE_SCAN_SQL),
    "archive_rejects": (archive.archive_rejects, archive.ARCHIVE_REJECTS_SQL),
    "parse_json": (archive.parse_json, archive.PARSE_JSON_SQL),
    "drop_blank_lines": (archive.drop_blank_lines, archive.DROP_BLANK_LINES_SQL),
    "drop_malformed": (archive.drop_malformed, archive.DROP_MALFORMED_SQL),
    "sql_view": (archive.sql_view, archive.SQL_VIEW_SQL),
    "drop_missing_keys": (archive.drop_missing_keys, archive.TOTAL_COUNTS_SQL),
    "archive_directory_union": (archive.archive_directory_union, archive.ARCHIVE_DIRECTORY_UNION_SQL),
    "genre_counts_by_roll": (archive.genre_counts_by_roll, archive.GENRE_COUNTS_BY_ROLL_SQL),
    "genre_rename_report": (archive.genre_rename_report, archive.GENRE_RENAME_REPORT_SQL),
    "map_partitions": (user_code.map_partitions, archive.MAP_PARTITIONS_SQL),
    "roll_label": (tracking.roll_label, tracking.ROLL_LABEL_SQL),
    "split_fields": (tokens.split_fields, tokens.SPLIT_FIELDS_SQL),
    "tokenize": (tokens.tokenize, tokens.TOKENIZE_SQL),
    "key_by": (tokens.key_by, tokens.KEY_BY_SQL),
    "word_count": (tokens.word_count, tokens.WORD_COUNT_SQL),
    "token_word_count": (tokens.token_word_count, tokens.WORD_COUNT_SQL),
    "explode_pairs": (tokens.explode_pairs, tokens.EXPLODE_PAIRS_SQL),
    "flat_map_rows": (user_code.flat_map_rows, tokens.FLAT_MAP_ROWS_SQL),
    "concat_partitions": (tokens.concat_partitions, tokens.CONCAT_PARTITIONS_SQL),
    "foreach_sink": (user_code.foreach_sink, tokens.FOREACH_SINK_SQL),
    "map_values": (pairs.map_values, pairs.MAP_VALUES_SQL),
    "collect_by_key": (pairs.collect_by_key, pairs.COLLECT_BY_KEY_SQL),
    "combine_by_key": (user_code.combine_by_key, pairs.COMBINE_BY_KEY_SQL),
    "reduce_by_key": (pairs.reduce_by_key, pairs.REDUCE_BY_KEY_SQL),
    "inner_join": (pairs.inner_join, pairs.INNER_JOIN_SQL),
    "join_combine": (pairs.join_combine, pairs.JOIN_COMBINE_SQL),
    "left_outer_join": (pairs.left_outer_join, pairs.LEFT_OUTER_JOIN_SQL),
    "cogroup": (pairs.cogroup, pairs.COGROUP_SQL),
    "person_sql_tables": (persons.person_sql_tables, persons.PERSON_SQL_TABLES_SQL),
    "select_all": (persons.select_all, persons.SELECT_ALL_SQL_REF),
    "filter_compare": (persons.filter_compare, persons.FILTER_COMPARE_SQL),
    "count_rows": (persons.count_rows, persons.COUNT_ROWS_SQL),
    "sum_column": (persons.sum_column, persons.SUM_COLUMN_SQL),
    "limit_rows": (persons.limit_rows, persons.LIMIT_ROWS_SQL),
    "union_all": (persons.union_all, persons.UNION_ALL_SQL),
    "enrich_lookup": (persons.enrich_lookup, persons.ENRICH_LOOKUP_SQL),
    "delimited_scan": (persons.delimited_scan, persons.DELIMITED_SCAN_SQL),
    "number_casts": (persons.number_casts, persons.NUMBER_CASTS_SQL),
    "format_records": (persons.format_records, persons.FORMAT_RECORDS_SQL),
    "map_rows": (user_code.map_rows, persons.MAP_ROWS_SQL),
    "visitor_sessions": (visitors.visitor_sessions, visitors.VISITOR_SESSIONS_SQL),
    "genre_audience": (visitors.genre_audience, visitors.GENRE_AUDIENCE_SQL),
    "genre_coviews": (visitors.genre_coviews, visitors.GENRE_COVIEWS_SQL),
    "person_upsert": (persons.person_upsert, persons.PERSON_UPSERT_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    fn, sql = CASES[name]
    tables_dir = data_dir(folder)
    assert spark_rows(fn(spark, tables_dir)) == duck_rows(duck(tables_dir), sql)


@pytest.mark.parametrize("name", ["total_counts", "archive_rejects", "word_count", "cogroup", "enrich_lookup",
                                  "collect_by_key", "visitor_sessions", "genre_audience", "genre_coviews"])
def test_matches_reference_sql_sf001(spark, name):
    fn, sql = CASES[name]
    tables_dir = data_dir("sf0.01")
    assert spark_rows(fn(spark, tables_dir)) == duck_rows(duck(tables_dir), sql)
