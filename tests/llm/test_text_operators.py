"""The text operators against brute force, on small rows made up here, odd ones included."""

import hashlib
import pathlib
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickvane.llm import quality as quality_module, repeated_passages, vector_join
from clickvane.llm.byte_grams import slots
from clickvane.llm.exact_duplicates import chunk_ends, exact_duplicates
from clickvane.llm.language_id import identify_language
from clickvane.llm.ngram_jaccard import near_duplicates
from clickvane.llm.quality import quality
from clickvane.llm.repeated_passages import remove_repeated_passages
from clickvane.llm.sequence_packing import pack_documents
from clickvane.llm.source_mixing import mix_documents, plan_mix, source_targets, splitting_tree
from clickvane.llm.toxicity import toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, component bigint, n bigint"


def _texts():
    rng = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    base = [" ".join(rng.choice(words, 120)) for _ in range(6)]
    near = [" ".join(w if rng.random() > 0.02 else "Edit" for w in base[0].split()) for _ in range(25)]
    passage = " ".join(rng.choice(words, 50))
    shared = [f"{b}\n{passage} {b[:40]}" for b in base[2:5]]
    odd = [None, "", " \t\n", "one two", "ONE two", "a b c\x1cd", "same " * 90, base[1], base[1], base[1] + " ", "x" * 200_000]
    return base + near + shared + odd


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None if i % 7 == 0 else "xx", None if i % 5 == 0 else f"s{i % 3}", 1, 2) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates(docs, empty):
    texts = _texts()
    sets = []
    for t in texts:
        w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    component[a] = component[b] = min(component[a], component[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_duplicates(docs).collect()}
    assert found == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    assert near_duplicates(empty).count() == 0


def test_repeated_passages(docs, empty):
    words = [WORD.findall(t or "") for t in _texts()]
    starts = {}
    for d, w in enumerate(words):
        for i in range(len(w) - 34):
            starts.setdefault(tuple(w[i:i + 35]), []).append((d, i))
    gone = {(d, i + k) for places in starts.values() if len(places) > 1 for d, i in places for k in range(35)}
    expected = {d: (len(w), " ".join(x for i, x in enumerate(w) if (d, i) not in gone)) for d, w in enumerate(words)}
    found = {r["doc_id"]: (r["n_words"], r["kept_text"]) for r in remove_repeated_passages(docs).collect()}
    assert found == expected
    assert remove_repeated_passages(empty).count() == 0


def test_repeated_passages_in_periodic_texts(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "TEXTS_AT_ONCE", 3)
    rng = np.random.default_rng(8)
    base = [list(rng.choice(["a", "b", "c"], n)) for n in (40, 60, 90)]
    words = [base[i % 3][i:i + 30] + ["a", "b"] * (i % 5) + ["c"] * (i % 9) + base[(i + 1) % 3][:i] for i in range(40)]
    starts = {}
    for d, w in enumerate(words):
        for i in range(len(w) - 11):
            starts.setdefault(tuple(w[i:i + 12]), []).append((d, i))
    gone = {(d, i + k) for places in starts.values() if len(places) > 1 for d, i in places for k in range(12)}
    rows = spark.createDataFrame([(d, " ".join(w)) for d, w in enumerate(words)], "doc_id bigint, text string").coalesce(2)
    found = {r["doc_id"]: r["kept_text"] for r in remove_repeated_passages(rows, 12).collect()}
    assert found == {d: " ".join(x for i, x in enumerate(w) if (d, i) not in gone) for d, w in enumerate(words)}


def test_repeated_passages_store_less_than_the_texts(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(f"{x:05x}" for x in rng.integers(0, 1 << 20, 1500)) for _ in range(80)] * 2
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")

    def stored_bytes():
        return sum(f.stat().st_size for f in pathlib.Path(spark.conf.get("spark.checkpoint.dir")).rglob("*.parquet"))

    before = stored_bytes()
    assert remove_repeated_passages(rows).where("n_removed = 1500").count() == len(texts)
    assert stored_bytes() - before < sum(map(len, texts))


def test_exact_duplicates(docs, empty):
    groups = {}
    for i, t in enumerate(_texts()):
        groups.setdefault(t or "", []).append(i)
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r[1:]) for r in exact_duplicates(docs).collect()} == expected
    assert exact_duplicates(empty).count() == 0
    data = np.random.default_rng(1).bytes(300_000)
    ends = chunk_ends(data)
    assert ends[-1] == len(data) and 10 < len(ends) and ends == sorted(set(ends))
    assert {e - 7 for e in chunk_ends(b"shifted" + data)} & set(ends[5:-1])


@pytest.mark.parametrize("block,strip", [(1 << 20, 1 << 22), (8 * 16, 100)])
def test_near_vectors(spark, monkeypatch, block, strip):
    """The second case cuts the table into many cells, blocks and strips."""
    monkeypatch.setattr(vector_join, "BLOCK_CELLS", block)
    monkeypatch.setattr(vector_join, "STRIP_CELLS", strip)
    rng = np.random.default_rng(5)
    v = np.repeat(rng.normal(size=(60, 8)), 4, 0) + rng.normal(size=(240, 8)) * 0.15
    v[100:160] = v[100] + rng.normal(size=(60, 8)).cumsum(0) * 0.05  # a long chain of near neighbours
    v[200:] = v[200]
    odd = [None, [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0], []]
    ids = rng.permutation(240).tolist()
    rows = [(i, x.tolist()) for i, x in zip(ids, v)] + list(enumerate(odd, 240))
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.array(ids)
    for _ in ids:
        component = np.where(linked, component, 999).min(1)
    expected = {i: (n - 1, c, i == c) for i, n, c in zip(ids, linked.sum(1).tolist(), component.tolist())}
    expected |= {i: (0, i, True) for i in range(240, 246)}
    found = vector_join.near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>").repartition(3))
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected


def test_mix(docs, empty):
    assert source_targets(np.array([10.0, 10, 0]), np.array([3.0, 1, 1]), 1.5, 2.0).tolist() == [20, 10, 0]
    quotas = splitting_tree(np.array([40, 7, 0]), 5, np.random.default_rng(0))
    assert quotas.sum(0).tolist() == [40, 7, 0] and np.ptp(quotas.sum(1)) <= 2
    size = "coalesce(length(text), 0)"
    plan = plan_mix(docs, size, (3.0, 1.0, 2.0), share=1.5).toPandas()
    assert len(plan) == len(_texts()) and plan.shards.map(len).max() <= 2
    assert mix_documents(docs, size, (3.0, 1.0, 2.0), share=1.5).count() == plan.shards.map(len).sum()
    assert plan_mix(empty, size, (1.0,)).count() == 0


def test_packing(docs, empty):
    found = pack_documents(docs, "coalesce(length(text), 0) + 1").toPandas()
    assert found.groupby("doc_id")["size"].sum().to_dict() == {i: len(t or "") + 1 for i, t in enumerate(_texts())}
    found = found.sort_values(["sequence", "position"])
    ends = found.groupby("sequence")["size"].cumsum()
    assert (ends - found["size"] == found.position).all() and (ends <= found.length).all()
    assert pack_documents(empty, "1").count() == 0


def test_classifiers(spark, empty):
    rng = np.random.default_rng(9)
    rows, labels = [], []
    for i in range(600):
        lang, bad, low = i % 2, rng.random() < 0.3, rng.random() < 0.4
        words = rng.choice(["the", "house", "with", "green"] if lang else ["das", "haus", "und", "gruen"], 40).tolist()
        if bad:  # a made-up insult
            words[5:5] = words[20:20] = ["zorkhead"]
        text = " ".join(words).upper() + "!!" if low else " ".join(words)
        rows.append((i, text, "en" if lang else "de", f"s{int(low)}", 0, 0))
        labels.append((i, int(bad), int(not low)))
    rows += [(600, None, None, None, 0, 0), (601, "", "en", None, 0, 0), (602, "123 !", "de", "s0", 0, 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([*labels, (600, None, None)], "doc_id bigint, toxic int, quality int")
    test = [i for i in range(600) if zlib.crc32(str(i).encode()) % 3 == 1]

    langs = {r["doc_id"]: r for r in identify_language(docs).collect()}
    assert np.mean([langs[i]["lang_pred"] == rows[i][2] for i in test]) > 0.98
    assert [langs[i]["lang_pred"] for i in (600, 601, 602)] == ["und"] * 3
    toxic = {r["doc_id"]: r for r in toxicity(docs, labels).collect()}
    assert all(toxic[i]["held_out"] for i in test) and len(toxic) == 603
    assert np.mean([toxic[i]["predicted"] == ("zorkhead" in rows[i][1].lower()) for i in test]) > 0.95
    good = {r["doc_id"]: r for r in quality(docs, labels).collect()}
    assert np.mean([good[i]["kept"] == rows[i][1].islower() for i in test]) > 0.95
    for result in (identify_language(empty), toxicity(empty, labels), quality(empty, labels)):
        assert result.count() == 0


def test_toxic_expressions_that_recur(spark):
    """Long texts whose mildly telling words are toxic only by how often they recur."""
    rng = np.random.default_rng(11)
    parts = ["ta", "lo", "mi", "ren", "su", "ka", "vi", "do"]  # made-up words for the test
    word = lambda: "".join(rng.choice(parts, rng.integers(1, 6)))
    texts = []
    for i in range(900):
        words = [word() for _ in range(250)]
        for at in rng.choice(250, 6 if i % 4 == 0 else int(rng.random() < 0.15), replace=False):
            words[at] = "talomi" + word()
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(900)], "doc_id bigint, toxic int")
    found = [r for r in toxicity(docs, labels).collect() if r["held_out"]]
    assert np.mean([r["predicted"] for r in found if r["doc_id"] % 4 == 0]) > 0.8
    assert np.mean([r["predicted"] for r in found if r["doc_id"] % 4]) < 0.05


def test_toxic_expression_keeps_its_ratio_beside_frequent_ngrams(spark):
    """A rare insult is found although ordinary texts often hold n-grams with nearly its hashes."""
    insult = " the zorkhead now "  # made up for the test
    letters = np.frombuffer(b"abcdefghijklmnopqrstuvwxyz", np.uint8).astype(np.uint64)
    every = np.zeros(1, np.uint64)
    for _ in range(5):
        every = ((every[:, None] << np.uint64(8)) | letters).ravel()
    place = slots(every, 22)
    rivals = []
    for i in range(1, len(insult) - 5):
        code = int.from_bytes(insult[i:i + 5].encode(), "big")
        alike = every[(place == slots(np.array([code], np.uint64), 22)[0]) & (every != code)]
        rivals += [int(c).to_bytes(5, "big").decode() for c in alike[:1]]
    assert len(rivals) > 3
    rng = np.random.default_rng(5)
    learnable = [i for i in range(400) if zlib.crc32(str(i).encode()) % 3 != 1]
    toxic = {*learnable[:4], *[i for i in range(400) if i not in learnable][:20]}
    texts = []
    for i in range(400):
        words = list(rng.choice(["over", "under", "along", "beside", "river", "meadow"], 30)) + 3 * rivals
        rng.shuffle(words)
        texts.append(" ".join(words[:15]) + (insult if i in toxic else " the now ") + " ".join(words[15:]))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in range(400)], "doc_id bigint, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity(docs, labels).collect() if r["held_out"]}
    assert min(s for i, s in scores.items() if i in toxic) > max(s for i, s in scores.items() if i not in toxic)


def test_quality_learns_from_every_unlabelled_document(spark, monkeypatch):
    """The rounds of co-training weigh all documents that may be learnt from, however many."""
    docs = spark.range(12_000).selectExpr("id AS doc_id", "repeat(if(id % 2 = 0, 'ab ', 'XY '), 3) AS text",
                                          "if(id % 2 = 0, 's0', 's1') AS source", "'en' AS lang")
    labels = spark.range(200).selectExpr("id AS doc_id", "cast(id % 2 = 0 AS int) AS quality")
    seen, cuts = [], quality_module._cuts
    monkeypatch.setattr(quality_module, "_cuts", lambda counts, share: seen.append(counts.sum()) or cuts(counts, share))
    scores = quality(docs, labels).collect()
    free = sum(zlib.crc32(str(i).encode()) % 3 != 1 for i in range(200, 12_000))
    assert seen[:2] == [free, free] and free > 6_000
    assert all(r["kept"] == (r["doc_id"] % 2 == 0) for r in scores)


def test_rare_language_is_learnt(spark):
    """A language with few of very many labelled texts can still be predicted."""
    last = spark.range(30_000).orderBy(F.xxhash64("id").desc()).limit(30).collect()  # never in a sample of all
    rare = F.col("id").isin([r["id"] for r in last])
    docs = spark.range(30_000).select(
        F.col("id").alias("doc_id"), F.when(rare, "zzuq qozzu uqzo zuqq").otherwise("the rain in the plain").alias("text"),
        F.when(rare, "qq").otherwise("en").alias("lang"))  # made-up language
    found = identify_language(docs).join(docs, "doc_id")
    assert {r["lang_pred"] for r in found.where("lang = 'qq'").collect()} == {"qq"}


def test_languages_of_one_script_differ_by_letter_pairs(spark):
    """Made-up languages with the same letters equally often, in other orders."""
    rng = np.random.default_rng(2)
    words = {"aa": ["कखग", "चछज"], "bb": ["खकग", "छचज"]}
    rows = [(i, " ".join(rng.permutation(10 * words[lang])), lang) for i, lang in enumerate(["aa", "bb"] * 200)]
    found = {r["doc_id"]: r["lang_pred"] for r in identify_language(
        spark.createDataFrame(rows, "doc_id bigint, text string, lang string")).collect()}
    assert all(found[i] == lang for i, _, lang in rows)
