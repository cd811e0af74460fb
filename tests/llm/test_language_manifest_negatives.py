"""Language identification, Merkle manifests and hard negatives against plain versions on small made-up tables."""

import hashlib
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tracklens.llm import language_id, merkle, negatives


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


# ---- language identification

WORDS = {"en": "the and that with which there have from".split(), "fr": "être où même les élèves français qui déjà".split(),
         "de": "straße über nicht auch schön für müssen und".split()}


@pytest.fixture(scope="module")
def spoken(spark):
    """Made-up texts in three languages, with odd rows and an extra column named like an output."""
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(rng.choice(WORDS[lang], 12)), lang) for i, lang in enumerate(list(WORDS) * 30)]
    rows += [(900, None, "en"), (901, "", "fr"), (902, "12 + 7 = ?", "de"), (903, "the and that", None), (904, "ÜBER DIE STRASSE " * 30000, "de"), (0, rows[0][1], "en")]
    return spark.createDataFrame([(*r, 0.1) for r in rows], "doc_id long, text string, lang string, score double")


def test_languages_follow_naive_bayes(spark, spoken):
    model = language_id.train(spoken)
    assert model.languages == ["de", "en", "fr"]
    assert np.allclose(np.exp(model.weights[:, :-1]).sum(1), 1, atol=1e-4) and math.isclose(np.exp(model.priors).sum(), 1)
    got = {r.doc_id: (r.lang_pred, r.score) for r in language_id.predict(spoken, model).collect()}
    assert {got[i] for i in (900, 901, 902)} == {("und", 0.0)}
    assert got[903][0] == "en" and got[904][0] == "de"
    assert all(got[i][0] == lang for i, lang in enumerate(list(WORDS) * 30))
    # one text by hand: every run of one to four characters, a boundary before and after each word
    text, seen = "Où, là", "\0où\0là"
    log = model.priors.copy()
    for n in range(1, 5):
        for k in range(len(seen) - n + 1):
            run = 0
            for c in seen[k:k + n]:
                run = (run * 0x110001 + ord(c) + 1) % (1 << 64)
            slot = int(language_id.mix(np.array([run], np.uint64))[0] % np.uint64(language_id.SLOTS))
            log += model.weights[:, slot]
    row = language_id.predict(spark.createDataFrame([(1, text)], "doc_id long, text string"), model).first()
    assert row.lang_pred == model.languages[log.argmax()]
    assert math.isclose(row.score, 1 / np.exp(log - log.max()).sum(), rel_tol=1e-4)


def test_scores_do_not_depend_on_neighbouring_texts():
    texts = ["abc déf", None, "x", "", "1 2", "long " * 70000, "zz top"]
    together = [(ok, slots[:, a:b]) for _, starts, good, slots in language_id.ngrams(pa.array(texts))
                for ok, a, b in zip(good, starts, [*starts[1:], slots.shape[1]])]
    for text, (ok, slots) in zip(texts, together, strict=True):
        _, _, good, alone = next(language_id.ngrams(pa.array([text], pa.string())))
        assert ok == good[0] and (slots == alone).all()


def test_languages_of_empty_tables(spark, spoken):
    model = language_id.train(spoken.limit(0))
    assert language_id.predict(spoken.limit(0), model).count() == 0
    assert {r.lang_pred for r in language_id.predict(spoken, model).collect()} == {"und"}


# ---- Merkle manifest

def tree(leaves):
    """The root and each leaf's siblings, by the definition."""
    nodes, paths = [(h, [i]) for i, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        above = []
        for k in range(0, len(nodes), 3):
            run = nodes[k:k + 3]
            for at, (_, members) in enumerate(run):
                for i in members:
                    paths[i].append(("".join(h for h, _ in run[:at]), "".join(h for h, _ in run[at + 1:])))
            above.append((sha(*(h for h, _ in run)), [i for _, m in run for i in m]))
        nodes = above
    return nodes[0][0], paths


def test_manifest_equals_plain_trees(spark, monkeypatch):
    # blocks of nine nodes, so that small groups need several tables of blocks
    monkeypatch.setattr(merkle, "LEVELS", 2)
    monkeypatch.setattr(merkle, "BLOCK", 9)
    sizes = {None: 4, "": 1, "a": 9, "b": 10, "c": 27, "d": 28, "é": 100, "one": 1, "two": 82}
    rows = [(100 * k + i, s, f"text {i}", "kept") for k, (s, n) in enumerate(sizes.items()) for i in range(n)]
    rows += [(None, "a", None, "kept"), (1001, "one", "", "kept"), (1001, "one", "", "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, path string").repartition(5)
    leaves = docs.withColumn("leaf", merkle.digest(F.col("doc_id"), F.col("text"))).withColumn("block", F.lit(1))
    out = merkle.manifest(leaves, "source", "doc_id", "leaf")
    got = sorted((r.source or "", r.source is not None, -1 if r.doc_id is None else r.doc_id, r.leaf, r.subroot, r.root, r.proof, r.fold, r.block)
                 for r in out.withColumn("proof", merkle.proof(F.col("path"))).withColumn("fold", merkle.folded(F.col("leaf"), F.col("path"))).collect())
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for i, s, t, _ in rows:
        groups.setdefault(s, []).append((-1 if i is None else i, sha(field(i), field(t))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([h for _, h in sorted(groups[s])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    want = []
    for s, upper in zip(order, above):
        for (i, leaf), path in zip(sorted(groups[s]), trees[s][1]):
            want.append((s or "", s is not None, i, leaf, trees[s][0], root, "".join(a + b for a, b in path + upper), root, 1))
    assert got == sorted(want)


def test_manifest_of_one_row_and_of_none(spark):
    rows = spark.createDataFrame([(1, "a", sha("x"))], "doc_id long, source string, leaf string")
    only = merkle.manifest(rows, "source", "doc_id", "leaf").first()
    assert only.path == [] and only.leaf == only.subroot == only.root
    assert merkle.manifest(rows.limit(0), "source", "doc_id", "leaf").count() == 0


def test_a_changed_row_is_noticed(spark):
    rows = spark.range(30).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), merkle.digest(F.col("id")).alias("leaf"))
    wrong = F.when(F.col("doc_id") == 7, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    found = merkle.manifest(rows, "source", "doc_id", "leaf").where(merkle.folded(wrong, F.col("path")) != F.col("root"))
    assert [r.doc_id for r in found.collect()] == [7]


# ---- hard negatives

def brute_force(rows, every=5):
    """(anchor, positive, rank, negative, scores) by comparing all rows."""
    seen = {}
    for i, x, label in rows:
        if i is not None and label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x):
            row = (label, [math.floor(256 * v) for v in x])
            seen[i] = min(seen.get(i, row), row)
    out = set()
    for a, (label, x) in seen.items():
        if a % every:
            continue
        near = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, (other, y) in seen.items() if i != a and len(y) == len(x))
        for s, i, other in [n for n in near if n[2] == label][:5]:
            fit = [(n, j) for n, j, l in near if l != label and 50 * -s <= 100 * -n <= 95 * -s][:3]
            out |= {(a, i, k + 1, j, -s, -n) for k, (n, j) in enumerate(fit)}
    return out


@pytest.mark.parametrize("spread", [0.05, 1.0])
def test_hard_negatives_equal_all_pairs(spark, monkeypatch, spread):
    # small blocks and buckets, so that anchors meet many of them
    for name, size in (("BLOCK_ROWS", 60), ("BLOCK_ANCHORS", 20), ("BUCKET_ROWS", 16)):
        monkeypatch.setattr(negatives, name, size)
    rng = np.random.default_rng(3)
    centre = rng.normal(0, 1, (3, 6))
    x = (centre[rng.integers(0, 3, 300)] + rng.normal(0, spread, (300, 6))) * rng.choice([0.2, 1, 3], 300)[:, None]
    rows = [(i, [float(v) for v in row], int(rng.integers(0, 4)) if i % 3 else 0) for i, row in enumerate(x)]
    rows += [(400, None, 1), (401, [0.1] * 6, None), (402, [0.1, None] * 3, 1), (403, [float("nan")] * 6, 1), (404, [float("inf")] * 6, 1), (405, [0.0] * 6, 1),
             (406, [0.5] * 3, 1), (407, [0.4] * 3, 1), (408, [0.4] * 3, 2), (410, [0.45] * 3, 1), (415, [], 1), (416, [], 1), (417, [], 2), rows[5], (10, rows[11][1], 2)]
    table = spark.createDataFrame([(*r, 7) for r in rows], "vec_id long, embedding array<double>, label int, score int").repartition(4)
    got = [tuple(r) for r in negatives.hard_negatives(table, F.col("vec_id") % 5 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)
    assert negatives.hard_negatives(table.limit(0), F.col("vec_id") % 5 == 0).count() == 0


def test_coordinate_ranges_keep_every_wanted_row():
    import pandas as pd

    rng = np.random.default_rng(8)
    x = rng.normal(0, 1, (400, 4)) * [9, 3, 1, 1] * 100
    index = negatives.buckets(pd.DataFrame({"id": range(400), "label": 0, "x": list(x.astype(np.int64))}))
    anchor = x[0] / np.linalg.norm(x[0])
    focus, kept = np.argsort(-np.abs(anchor))[:3], 0
    for bucket in index:
        rows = bucket.candidates(anchor, focus, 0.97)
        wanted = np.flatnonzero(bucket.unit @ anchor >= 0.97)
        assert np.isin(wanted, np.arange(len(bucket.ids))[rows]).all()
        kept += len(np.arange(len(bucket.ids))[rows])
    assert kept < 300  # and leave others out
