"""Queries over delimited person and occupation files, including the SQL-table demos."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickvane import tables
from clickvane.functions.json import render_json
from clickvane.functions.text import field, int_from_text, null_as_text, split_fields
from clickvane.session import run_dir
from clickvane.sinks.current_rows import update_rows
from clickvane.sinks.files import single_file_json
from clickvane.sources import delimited

HISTORY_FILE = "person_history.txt"
NEW_FILE = "person_new.txt"

# Names of the SQL views the person tables are registered under.
HISTORY_VIEW = "person_history"
NEW_VIEW = "person_new"
ALL_VIEW = "person_all"

SELECT_ALL_SQL = "select * from {view}"
YOUNGER_THAN_SQL = "select * from {view} where age < {bound}"
COUNT_SQL = "select count(1) as n from {view}"
SUM_AGE_SQL = "select sum(age) as total_age from {view}"

PERSON_COLUMNS = ["id", "name", "sex", "age", "date"]


def _person_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "person_lines")


def _occupation_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.load(spark, tables_dir, "occupation_lines")


def register_person_tables(people: DataFrame) -> DataFrame:
    """Register history, new and their union as SQL views, replacing earlier ones."""
    history = people.where(F.col("source") == HISTORY_FILE).select(*PERSON_COLUMNS)
    new = people.where(F.col("source") == NEW_FILE).select(*PERSON_COLUMNS)
    history.createOrReplaceTempView(HISTORY_VIEW)
    new.createOrReplaceTempView(NEW_VIEW)
    union = history.unionByName(new)
    union.createOrReplaceTempView(ALL_VIEW)
    return union


def person_sql_tables(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Typed persons of both files with their source file; the SQL views are registered."""
    people = delimited.persons(_person_lines(spark, tables_dir), strict=strict)
    register_person_tables(people)
    return people


def _persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All persons as the union of the history and new views."""
    person_sql_tables(spark, tables_dir)
    return spark.table(ALL_VIEW)


def select_all(spark: SparkSession, tables_dir: str, view: str = HISTORY_VIEW) -> DataFrame:
    """``select *`` over one registered person view (the history file by default)."""
    person_sql_tables(spark, tables_dir)
    return spark.sql(SELECT_ALL_SQL.format(view=view))


def filter_compare(spark: SparkSession, tables_dir: str, bound: int = 30) -> DataFrame:
    """Persons strictly younger than ``bound``."""
    person_sql_tables(spark, tables_dir)
    return spark.sql(YOUNGER_THAN_SQL.format(view=ALL_VIEW, bound=int(bound)))


def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of persons, duplicates counted."""
    person_sql_tables(spark, tables_dir)
    return spark.sql(COUNT_SQL.format(view=ALL_VIEW))


def sum_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum of all ages; null when there are no persons."""
    person_sql_tables(spark, tables_dir)
    return spark.sql(SUM_AGE_SQL.format(view=ALL_VIEW)).select(
        F.col("total_age").cast("bigint").alias("total_age"))


def limit_rows(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """``n`` persons, the first by id, age and name so that the result is repeatable."""
    return _persons(spark, tables_dir).orderBy("id", "age", "name").limit(n)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History persons followed by new persons, duplicates kept."""
    return _persons(spark, tables_dir)


def enrich_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person with the name of every occupation of the same id (exact text match)."""
    people = _persons(spark, tables_dir)
    jobs = delimited.occupations(_occupation_lines(spark, tables_dir))
    return people.join(jobs, "id", "inner").select("id", "name", "sex", "age", "occupationName")


def delimited_scan(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Occupation lines as typed rows (lenient unless ``strict``)."""
    return delimited.occupations(_occupation_lines(spark, tables_dir), strict=strict)


def number_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Age text of each person line with four fields, as an integer and back as text."""
    lines = _person_lines(spark, tables_dir).select("file_name", "line_no",
                                                    split_fields("value").alias("_f"))
    age = int_from_text(field("_f", 3))
    return lines.where(F.size("_f") >= 4).select(
        "file_name", "line_no", field("_f", 3).alias("age_text"), age.alias("age"),
        age.cast("string").alias("age_as_text"))


def format_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each person line with two or more fields as one ``id,name,sex,age`` record."""
    lines = _person_lines(spark, tables_dir).select("file_name", "line_no",
                                                    split_fields("value").alias("_f"))
    parts = [null_as_text(field("_f", i)) for i in range(4)]
    return lines.where(F.size("_f") >= 2).select(
        "file_name", "line_no", F.concat_ws(",", *parts).alias("record"))


def person_json_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons as JSON lines in one output file, read back."""
    people = _persons(spark, tables_dir)
    out = f"{run_dir(spark, 'person-json-export')}/persons"
    return single_file_json(spark, people.select(render_json(PERSON_COLUMNS).alias("json")), out)


def single_file_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupations as JSON lines in one output file, read back."""
    jobs = delimited_scan(spark, tables_dir)
    out = f"{run_dir(spark, 'occupation-export')}/occupations"
    return single_file_json(spark, jobs.select(render_json(["id", "occupationName"]).alias("json")), out)



def person_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The person history brought up to date with the new file: each id's current name, sex and age, and
    whether the new file added it, changed it or left it as it was.

    Of several lines for an id in one file the last counts; lines without an id are left out.
    """
    people = delimited.persons(_person_lines(spark, tables_dir), keep=("line_no",)).where("id <> ''")
    last = people.groupBy("source", "id").agg(F.max_by(F.struct("name", "sex", "age"), "line_no").alias("last"))
    last = last.select("source", "id", "last.*")
    root = run_dir(spark, "person-history")
    for file in (HISTORY_FILE, NEW_FILE):
        current = update_rows(last.where(F.col("source") == file).drop("source"), "id", root)
    return current


# Reference SQL (DuckDB) over person_lines and occupation_lines.
_FIELDS_SQL = """CASE WHEN value = '' THEN [''] WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
  ELSE string_split(regexp_replace(value, ',+$', ''), ',') END"""
PERSONS_SQL = f"""SELECT file_name AS source, line_no, f[1] AS id, f[2] AS name, f[3] AS sex,
  TRY_CAST(trim(f[4], ' ') AS INTEGER) AS age, CAST(0 AS BIGINT) AS date
FROM (SELECT file_name, line_no, {_FIELDS_SQL} AS f FROM person_lines)
WHERE len(f) >= 4 AND TRY_CAST(trim(f[4], ' ') AS INTEGER) IS NOT NULL"""
OCCUPATIONS_SQL = f"""SELECT f[1] AS id, f[2] AS occupationName
FROM (SELECT {_FIELDS_SQL} AS f FROM occupation_lines) WHERE len(f) >= 2"""
PERSON_SQL_TABLES_SQL = f"SELECT source, id, name, sex, age, date FROM ({PERSONS_SQL})"
SELECT_ALL_SQL_REF = f"SELECT id, name, sex, age, date FROM ({PERSONS_SQL}) WHERE source = 'person_history.txt'"
FILTER_COMPARE_SQL = f"SELECT id, name, sex, age, date FROM ({PERSONS_SQL}) WHERE age < 30"
COUNT_ROWS_SQL = f"SELECT count(*) AS n FROM ({PERSONS_SQL})"
SUM_COLUMN_SQL = f"SELECT CAST(sum(age) AS BIGINT) AS total_age FROM ({PERSONS_SQL})"
LIMIT_ROWS_SQL = f"""SELECT id, name, sex, age, date FROM ({PERSONS_SQL})
ORDER BY id NULLS FIRST, age NULLS FIRST, name NULLS FIRST LIMIT 10"""
UNION_ALL_SQL = f"SELECT id, name, sex, age, date FROM ({PERSONS_SQL})"
ENRICH_LOOKUP_SQL = f"""SELECT p.id, p.name, p.sex, p.age, o.occupationName
FROM ({PERSONS_SQL}) p JOIN ({OCCUPATIONS_SQL}) o ON p.id = o.id"""
DELIMITED_SCAN_SQL = OCCUPATIONS_SQL
NUMBER_CASTS_SQL = f"""SELECT file_name, line_no, f[4] AS age_text, TRY_CAST(trim(f[4], ' ') AS INTEGER) AS age,
  CAST(TRY_CAST(trim(f[4], ' ') AS INTEGER) AS VARCHAR) AS age_as_text
FROM (SELECT file_name, line_no, {_FIELDS_SQL} AS f FROM person_lines) WHERE len(f) >= 4"""
FORMAT_RECORDS_SQL = f"""SELECT file_name, line_no,
  coalesce(f[1], 'null') || ',' || coalesce(f[2], 'null') || ',' || coalesce(f[3], 'null') || ',' || coalesce(f[4], 'null') AS record
FROM (SELECT file_name, line_no, {_FIELDS_SQL} AS f FROM person_lines) WHERE len(f) >= 2"""
MAP_ROWS_SQL = f"""SELECT file_name, line_no, f[2] AS name, f[4] AS age
FROM (SELECT file_name, line_no, {_FIELDS_SQL} AS f FROM person_lines)"""
PERSON_UPSERT_SQL = f"""WITH p AS (SELECT * FROM ({PERSONS_SQL}) WHERE id <> ''
  QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY line_no DESC) = 1),
h AS (SELECT * FROM p WHERE source = 'person_history.txt'), n AS (SELECT * FROM p WHERE source = 'person_new.txt')
SELECT n.id, n.name, n.sex, n.age, CASE WHEN h.id IS NULL THEN 'new'
  WHEN (n.name, n.sex, n.age) IS DISTINCT FROM (h.name, h.sex, h.age) THEN 'changed' ELSE 'unchanged' END AS status
FROM n LEFT JOIN h ON n.id = h.id
UNION ALL SELECT id, name, sex, age, 'unchanged' FROM h WHERE id NOT IN (SELECT id FROM n)"""
