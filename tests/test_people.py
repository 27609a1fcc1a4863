"""Queries about visitors and persons, and user code, against plain Python on small made-up rows."""

import random

from pyspark.sql import types as T

from clickvane.operators import udx
from clickvane.plans import visitors
from clickvane.sinks.current_rows import update_rows
from conftest import data_dir
from oracle import duck, duck_rows, spark_rows


def test_suggestions(spark):
    for folder in ("sf0.001", "odd"):
        found = spark_rows(visitors.visitor_suggestions(spark, data_dir(folder)))
        expected = duck_rows(duck(data_dir(folder)), visitors.VISITOR_SUGGESTIONS_SQL)
        assert [r[:3] for r in found] == [r[:3] for r in expected]
        assert all(abs(a[3] - b[3]) < 1e-9 for a, b in zip(found, expected))


def test_suggestions_from_blocks_of_the_matrix(spark, monkeypatch):
    monkeypatch.setattr(visitors, "MATRIX_CELLS", 30)
    rng = random.Random(2)
    seen = {(f"v{rng.randrange(25)}", f"g{int(rng.paretovariate(0.7)) % 9}") for _ in range(90)}
    viewed = {}
    for v, g in seen:
        viewed.setdefault(v, set()).add(g)
    fans = {g: {v for v, s in viewed.items() if g in s} for _, g in seen}
    expected = {}
    for v, own in viewed.items():
        scores = {g: sum(len(fans[g] & fans[h]) / len(fans[g] | fans[h]) for h in own) for g in fans.keys() - own}
        best = sorted((-round(s, 9), g) for g, s in scores.items() if s > 0)[:3]
        expected |= {(v, i + 1): (g, -s) for i, (s, g) in enumerate(best)}
    found = visitors.suggestions(spark.createDataFrame(sorted(seen), "visitorId string, genreId string"))
    assert {(r["visitorId"], r["rank"]): (r["genreId"], round(r["score"], 9)) for r in found.collect()} == expected
    # No row for each set of genres and similar genre: only visitors are joined, with their suggestions.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 1


def test_funnel(spark):
    rng = random.Random(5)
    names = ["product:1", "product", "cart:x", "checkout", "checkout:a:b", "home", "products", "", None]
    rows = [(rng.choice(["v1", "v2", "v3", "v4", "", None]), rng.choice(["a", "b", "c", "", None]), rng.choice(names), at)
            for at in range(70)]
    kinds = [(v, s, n.split(":")[0] if n is not None else None, at) for v, s, n, at in rows if v is not None]
    expected = {}
    for section in {s for _, s, k, _ in kinds if k == "product"}:
        seen = [(v, at) for v, s, k, at in kinds if k == "product" and s == section]
        carts = [(v, at) for v, _, k, at in kinds if k == "cart" and any(w == v and t < at for w, t in seen)]
        out = [v for v, _, k, at in kinds if k == "checkout" and any(w == v and t < at for w, t in carts)]
        expected[section] = len({v for v, _ in seen}), len({v for v, _ in carts}), len({*out})
    pages = spark.createDataFrame(rows + rows[:20], "visitorId string, siteSections string, pageName string, at int")
    assert {r[0]: tuple(r[1:]) for r in visitors.funnel(pages).collect()} == expected


def test_funnel_of_stored_messages(spark):
    rows = visitors.checkout_funnel(spark, data_dir("sf0.001")).collect()
    assert rows and all(r["viewed"] >= r["carted"] >= r["checked_out"] for r in rows)


def test_identities(spark):
    chain = [(f"c{i:02}", f"l{i + j}") for i in range(40) for j in (0, 1)]
    visits = chain + [("x", "shared"), ("y", "shared"), ("y", "own"), ("", None), ("z", None), (None, "l1"), ("x", "shared")]
    found = {r[0]: tuple(r[1:]) for r in visitors.identities(spark.createDataFrame(visits, "visitorId string, login string")).collect()}
    assert found == {f"c{i:02}": ("c00", 40, 41) for i in range(40)} | {
        "x": ("x", 2, 2), "y": ("x", 2, 2), "": ("", 1, 0), "z": ("z", 1, 0)}
    assert visitors.identities(spark.createDataFrame([], "visitorId string, login string")).count() == 0


def test_updated_rows(spark, scratch):
    schema = "id string, name string, age int"
    first = update_rows(spark.createDataFrame([("1", "a", 3), ("2", None, 4), ("3", "c", None)], schema), "id", scratch)
    assert {r["status"] for r in first.collect()} == {"new"}
    new = spark.createDataFrame([("2", None, 4), ("3", "c", 5), ("4", None, None), (None, "d", 1)], schema)
    assert spark_rows(update_rows(new, "id", scratch)) == [
        ("1", "a", 3, "unchanged"), ("2", None, 4, "unchanged"), ("3", "c", 5, "changed"), ("4", None, None, "new")]
    assert {r["status"] for r in update_rows(new, "id", scratch).collect()} == {"unchanged"}


def test_combiners_are_handed_on(spark):
    rows = spark.range(5000).selectExpr("id % 700 AS k", "id AS v")
    sums = udx.combine_by_key(rows, "k", "v", lambda v: v, lambda c, v: c + v, lambda a, b: a + b, lambda c: c, T.LongType(), held=100)
    assert spark_rows(sums) == spark_rows(rows.groupBy("k").sum("v"))


def test_table_function_in_sql(spark):
    def upto(n):
        yield from ((i, "x" * i) for i in range(n or 0))

    spark.udtf.register("upto", udx.table_function(upto, T.StructType([T.StructField("i", T.IntegerType()), T.StructField("text", T.StringType())])))
    found = spark.sql("SELECT n, i, text FROM VALUES (2), (0), (NULL), (1) AS t(n), LATERAL upto(t.n)")
    assert spark_rows(found) == [(1, 0, ""), (2, 0, ""), (2, 1, "x")]
