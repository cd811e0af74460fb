"""Corpus operators on repeated rows, clashing column names and very long texts, and each stage of the corpus pipeline.

All texts, keys and questions here are made up for the tests.
"""

import hashlib
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tracklens.llm import decontamination, embeddings, mixing, quality, repeats, secrets, shingle_join

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdefgé"), RNG.integers(2, 9))) for _ in range(3000)]
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def prose(n, seed):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCUMENT).repartition(3)


def test_factorisation_machine_equals_explicit_pairs():
    model = quality.FactorisationMachine()
    model.linear[:] = RNG.normal(size=len(model.linear))
    model.factors[:] = RNG.normal(size=model.factors.shape) * 0.3
    index, value, starts = RNG.integers(0, len(model.linear), 30), RNG.random(30), np.array([0, 1, 12, 30])
    got = model.logits(starts, index, value)
    for k, (a, b) in enumerate(zip(starts, starts[1:])):
        want = sum(model.linear[i] * v for i, v in zip(index[a:b], value[a:b]))
        want += sum(float(model.factors[index[i]] @ model.factors[index[j]]) * value[i] * value[j] for i in range(a, b) for j in range(i + 1, b))
        assert math.isclose(got[k], want, rel_tol=1e-3, abs_tol=1e-3)


def test_known_secrets_equal_a_plain_scan(spark):
    assign = re.compile(r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.A)
    kinds = [("assign", assign, lambda m: len(m[1]) >= 6), ("access", re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20), ("hex", re.compile(r"[0-9a-f]+"), lambda m: len(m[0]) >= 24)]
    parts = ["password=", "API_KEY: '", "token", " = ", "AKIA", "ABCDEFGHIJ0123456789", "0123456789abcdef", "short", "é", "😀", "\n", " ", "x", '"', "secret"]
    texts = ["".join(np.random.default_rng(i).choice(parts, 30)) for i in range(300)] + [None, "", "token=abcdef" * 20000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets if s.kind < 3] for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(texts):
        want = sorted((m.start(), k, m.end()) for k, (_, pattern, good) in enumerate(kinds) for m in pattern.finditer(text or "") if good(m))
        assert got[i] == [(k, a, b) for a, k, b in want], text


def test_redaction_keeps_columns_of_any_name(spark):
    rows = spark.createDataFrame([("password=hunter22", "mine", 1), ("plain", None, 2)], "text string, secrets string, _known int")
    assert [tuple(r) for r in secrets.redact(rows).orderBy("_known").collect()] == [("[SECRET]", "mine", 1), ("plain", None, 2)]


def test_copies_follow_the_poisson_distribution_of_each_source(spark):
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat('x', 10) AS text", "if(id % 4 = 0, 'a', 'b') AS source", "'s' AS steps", "'r' AS rate", "'_' AS _source", "id AS place")
    targets = spark.createDataFrame([("a", 1.0), ("b", 1.0)], "source string, weight double")
    out = mixing.replicate(docs, targets)
    assert out.columns == [*docs.columns, "copy"] and out.select("steps", "rate", "_source").distinct().collect() == [("s", "r", "_")]
    assert out.where("place != doc_id").count() == 0
    got = {r.doc_id: r["count"] for r in out.groupBy("doc_id").count().collect()}
    for r in docs.select("doc_id", "source", mixing.uniform(F.col("doc_id"), F.lit(17)).alias("u")).collect():
        rate, copies, below = {"a": 2.0, "b": 2 / 3}[r.source], 0, 0.0
        while (below := below + math.exp(-rate) * rate ** copies / math.factorial(copies)) <= r.u:
            copies += 1
        assert got.get(r.doc_id, 0) == copies


def test_repeated_rows_repeat_all_their_bytes(spark):
    text, other = prose(120, 1)[:700], prose(200, 2)
    rows = [(1, text), (1, text), (2, other), (3, other[:450] + "tail"), (4, "é" * 250), (4, "é" * 250), (5, "short"), (5, "short"), (6, None)]
    got = sorted(tuple(r) for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", "n_removed", "n_spans", "kept_sha256").collect())
    data, length, want = [(t or "").encode() for _, t in rows], 400, []
    for i, (doc, d) in enumerate(zip((r[0] for r in rows), data)):
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - length + 1):
            if any(d[s:s + length] == e[k:k + length] for j, e in enumerate(data) for k in range(len(e) - length + 1) if (i, s) != (j, k)):
                gone[s:s + length] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        want.append((doc, int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(d) else 0, hashlib.sha256(kept).hexdigest()))
    assert got == sorted(want)


def test_vectors_of_every_length_are_linked(spark):
    rows = [(i, RNG.normal(size=4).tolist()) for i in range(20)] + [(30, [1.0, 2.0, 3.0]), (31, [1.0, 2.0, 3.01]), (32, [5.0]), (33, [2.0, 1.0]), (33, [2.0, 1.0])]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert got[30] == (1, 30) and got[31] == (1, 30) and got[32] == (0, 32) and got[33] == (0, 33)


def test_short_items_are_found_word_for_word(spark):
    bench = spark.createDataFrame([(1, "What is 12 times 7?"), (2, "Yes"), (3, "1 2 3 4 5 6 7 8 9 10 11 12")], "item_id long, text string")
    rows = [(1, "He asked: what is 12 times 7? Nobody knew."), (2, "What is 13 times 7?"), (3, "yes"), (4, "so 1 2 3 4 5 6 7 8 9 10 11 12 it goes"), (5, "1 2 3 4 5 6 7 8 9 10 11"), (6, None)]
    found = decontamination.contaminated(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 1), (4, 3)]


def test_planted_items_are_found_in_long_texts(spark):
    items = [prose(25 + 5 * k, 100 + k) for k in range(12)]
    texts = [prose(400 + 900 * (i % 5), 500 + i) for i in range(60)]
    for i in range(0, 60, 3):
        texts[i] = texts[i][:1000] + " " + items[i % 12] + " " + texts[i][1000:]
    texts.append(" ".join([prose(60_000, 9), items[4]]))
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(i, k) for i, t in enumerate(texts) for k, item in enumerate(items) if item in t}


def test_groups_of_near_copies_and_representatives(spark):
    base = prose(300, 3).split(" ")
    near = [" ".join("other" if RNG.random() < 0.01 else w for w in base) for _ in range(120)]
    rows = [(i, t, "a") for i, t in enumerate([*near, near[5], *(prose(50, 20 + k) for k in range(5))])] + [(7, near[7], "a"), (0, prose(80, 4), "a"), (None, near[1], "a")]
    got = shingle_join.similar_groups(documents(spark, rows)).collect()
    size = {r.component_id: sum(x.component_id == r.component_id for x in got) for r in got}
    assert size[0] == 124  # 121 texts with ids, the repeated row, the clean text that shares id 0, and the row without an id
    assert sorted(r.doc_id or 0 for r in got if r.component_id == 0 and r.representative) == [0, 0, 0]


# ---- stages of the pipeline

def test_near_duplicate_stage_judges_rows_by_their_text(spark):
    copy = prose(60, 30)
    rows = [(1, copy, "a"), (2, copy + " end", "a"), (2, prose(60, 31), "a"), (3, "", "a"), (4, None, "a"), (5, None, "b"), (None, copy, "a"), (6, prose(9, 32), "a"), (6, prose(9, 32), "a")]
    docs = documents(spark, rows).withColumn("row", F.lit(5))
    out = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert out.columns == docs.columns
    kept = sorted((r.doc_id or 0, r.text or "") for r in out.collect())
    assert kept == sorted([(1, copy), (2, prose(60, 31)), (3, ""), (4, ""), (5, ""), (0, copy), (6, prose(9, 32))])


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A folder with documents, labels and a benchmark."""
    base = str(tmp_path_factory.mktemp("tables"))
    good = [(i, prose(80, 200 + i).capitalize() + ".", f"s{i % 3}") for i in range(80)]
    junk = [(100 + i, "CLICK!! BUY!! " * 30 + str(i), "s0") for i in range(40)]
    item = "What is the sum of all numbers that the old clerk wrote into the green book before lunch on that day?"
    rows = [*good, *junk, (200, good[0][1], "s0"), (201, prose(60, 900) + " " + item, "s1"), (202, prose(60, 901) + " password=abcdef123", None)]
    documents(spark, rows).write.parquet(f"{base}/documents.parquet")
    spark.createDataFrame([(i, int(i < 100), 0) for i, _, _ in rows[:-3]], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{base}/benchmark.parquet")
    return base


def test_every_stage_takes_effect(spark, tables):
    docs, seen = spark.read.parquet(f"{tables}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        columns, docs = docs.columns, corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert docs.columns[:len(columns)] == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    first, near, clean, safe, mixed = seen.values()
    assert set(range(80)) <= set(first) and not set(range(100, 140)) & set(first)
    assert set(first) - set(near) == {200} and set(near) - set(clean) == {201}
    assert set(safe) == set(clean) and safe[202].endswith(" [SECRET]") and all(safe[i] == clean[i] for i in range(80))
    assert set(mixed) <= set(safe)


def test_pipeline_of_an_empty_table(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
