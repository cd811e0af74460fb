"""Corpus operators against brute-force versions on small made-up tables that include odd rows."""

import base64
import hashlib
import math
import re
from collections import Counter

import numpy as np
import pytest

from tracklens.llm import decontamination, embeddings, language_model, mixing, quality, repeats, secrets, shingle_join, toxicity, warc

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, node string"


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, empty, null, short and very long ones."""
    rng = np.random.default_rng(4)
    vocabulary = ["".join(rng.choice(list("abcdeéo"), rng.integers(2, 8))) for _ in range(900)]
    some = lambda n: " ".join(rng.choice(vocabulary, n))
    passage, base = some(120), some(300)
    near = [" ".join(w if rng.random() > 0.01 else "changed" for w in base.split(" ")) for _ in range(6)]
    return [base, base, *near, some(60) + " " + passage + "\n" + some(80), passage + some(50), None, "", "  \t ", "one two", "One  TWO",
            some(9000), "ab " * 400, *(some(n) for n in (30, 100, 200))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), 0.5, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def test_similar_groups_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = words_of(t)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingle_join.similar_groups(docs).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_repeated_windows_match_a_count_of_all_windows(docs, texts):
    length, data = 400, [(t or "").encode() for t in texts]
    seen = Counter(d[s:s + length] for d in data for s in range(len(d) - length + 1))
    want = {}
    for i, d in enumerate(data):
        gone = np.zeros(len(d), bool)
        for s in range(len(d) - length + 1):
            if seen[d[s:s + length]] > 1:
                gone[s:s + length] = True
        kept = np.frombuffer(d, np.uint8)[~gone].tobytes()
        want[i] = (len(d), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.kept_sha256) for r in repeats.remove_repeats(docs).collect()}
    assert got == want


def test_secrets_and_redaction(spark):
    # credentials below are invented for this test
    rows = ["say password: hunter22x and more", "é token=abc", "AKIA" + "Q7" * 9, "id " + "0a1b2c3d" * 4 + ".", None, "",
            "key qZ8vL2mX9pT4wR7sB3nK6yD1 end", "a-long-but-plain-word-chain-of-text", "secret=token :abcdefg"]
    df = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    assert found[0] == [(0, 4, 23)] and found[1] == [] and found[2] == [(1, 0, 22)] and found[3] == [(2, 3, 35)]
    assert found[4] == found[5] == found[7] == found[8] == []
    assert len(found[6]) == 1 and found[6][0][0] == 3
    clean = {r.doc_id: r.text for r in secrets.redact(df).collect()}
    assert clean[0] == "say [SECRET] and more" and clean[1] == rows[1] and clean[4] is None


def test_random_keys_with_few_digits_are_found(spark):
    # keys invented for this test: without a digit, and with one run of digits; then names that only look long
    keys = ["qZvLmXpTwRsBnKyDcGhJ", "qZvLmXpTw47RsBnKyDcGhJ", "QzVlm-XpTwRsBnKyDcGhJfA"]
    names = ["/usr/share/JavaHome/readme", "customerOrderNumberFormat", "chapter-12-of-the-long-story", "LICENSE_AGREEMENT_TEXT_v2"]
    df = spark.createDataFrame(list(enumerate(f"see {t} here" for t in keys + names)), "doc_id long, text string")
    found = {r.doc_id: [s.kind for s in r.secrets] for r in secrets.find_secrets(df).collect()}
    assert found == {i: [3] if i < len(keys) else [] for i in range(len(keys + names))}


def test_archive_round_trip_with_record_starts_inside_payloads(spark, tmp_path):
    inner = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = ["x", "", None, "WARC/1.0\r\n", "a" + inner * 2 + "é", "x", "WARC/1.0\r\n" * 3 + "tail", inner, inner]
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"))
    first = {}
    for i, h in enumerate(html):
        first.setdefault(h or "", i)
    want = {i: (len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode(),
                None if first[h or ""] == i else first[h or ""]) for i, h in enumerate(html)}
    got = warc.read_archive(spark, str(tmp_path / "archive")).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in got} == want and len(got) == len(html)


def test_near_duplicate_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(300, 16))
    x[100:140] = x[0] + rng.normal(size=(40, 16)) * 0.12
    x[200:210] = x[5]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [0.0] * 16), (302, [float("nan")] * 16), (303, [None] * 16)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    links = near.sum(1) - 1
    assert sum(got[i][0] for i in range(300)) >= 0.9 * links.sum() and all(got[i][0] <= links[i] for i in range(300))
    assert all(got[i] == (0, i) for i in range(300, 304))


def test_reparameterised_question_is_found(spark):
    # an invented question, once with other numbers and names, and once with one value replaced inconsistently
    item = "A train with driver Smith leaves the old station at 9 and travels 120 km before driver Smith stops for a long break near the river."
    other = item.replace("Smith", "Jones").replace("120", "75").replace(" 9 ", " 11 ")
    docs = spark.createDataFrame([(1, "Before. " + other + " After."), (2, "Nothing of the kind is written here at all, only plain words."), (3, None), (4, "")], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()] == [(1, 7)]


def test_exact_copy_is_found_beside_variants(spark):
    # an invented question and two variants of it, in one document
    item = "A train with driver Smith leaves the old station at 9 and travels 120 km before driver Smith stops for a long break near the river."
    variants = [item.replace("Smith", n).replace("120", k).replace(" 9 ", h) for n, k, h in (("Jones", "75", " 11 "), ("Brown", "60", " 7 "))]
    docs = spark.createDataFrame([(1, " ".join([variants[0], item, variants[1]]))], "doc_id long, text string")
    bench = spark.createDataFrame([(7, item)], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, bench).collect()] == [(1, 7)]


def test_items_rich_in_values_and_long_passages_are_found(spark):
    # an invented question full of numbers and names, and an invented long item of which a document quotes 25 of 60 words
    pens = "At the market Ann has 3 pens, Bob has 5 pens, Cy has 7 pens, Dee has 9 pens. How many pens do they have?"
    long = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(60)]
    other = pens.replace("Ann", "Eve").replace("3", "4").replace("Dee", "Flo")
    rows = [(1, "Before. " + pens + " After."), (2, other), (3, "quoted " + " ".join(long[20:45]) + " here"), (4, " ".join(long[20:30]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, pens), (8, " ".join(long))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.contaminated(docs, bench).collect()}
    assert set(found) == {(1, 7), (2, 7), (3, 8)} and found[1, 7] == 1.0 and found[3, 8] < 0.5


def test_copies_in_capitals_are_found(spark):
    # invented questions, copied in capitals, also with other numbers, and within ordinary text
    item = "A train with driver Smith leaves the old station at 9 and travels 120 km before driver Smith stops for a long break near the river."
    accents = "Quelle était la durée du trajet où Élodie a traversé la forêt près du château après 3 heures de marche à pied?"
    rows = [(1, item.upper()), (2, "He said to Bob Ray: " + item.replace("120", "75").upper() + " Then Bob Ray left us alone."), (3, accents.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(7, item), (8, accents)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.coverage for r in decontamination.contaminated(docs, bench).collect()}
    assert found == {(1, 7): 1.0, (2, 7): 1.0, (3, 8): 1.0}


def test_mixing_reaches_target_weights_and_repeats_itself(spark):
    docs = spark.range(6000).selectExpr("id AS doc_id", "'text' AS text", "if(id % 3 = 0, NULL, if(id % 3 = 1, 'a', 'b')) AS source", "1 AS rate")
    targets = spark.createDataFrame([("a", 3.0), (None, 1.0)], "source string, weight double")
    counts = [{r.source: r["count"] for r in mixing.replicate(d, targets).groupBy("source").count().collect()} for d in (docs, docs.repartition(7))]
    assert counts[0] == counts[1] and set(counts[0]) == {"a", None}
    assert abs(counts[0]["a"] - 4500) < 250 and abs(counts[0][None] - 1500) < 150


def test_base_likelihood_matches_counts(docs, texts):
    counts = language_model.word_counts(docs)
    got = {r.doc_id: r for r in language_model.likelihoods(docs, language_model.train(docs, counts), counts).collect()}
    lists = [words_of(t) + [None] for t in texts]
    c = Counter(w for words in lists for w in words)
    total, distinct = sum(c.values()), len(c)
    for i, words in enumerate(lists):
        want = sum(math.log10((c[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert abs(got[i].base_score - want) < 1e-6 and got[i].n_tokens == got[i].n_known == len(words) and got[i].score < 0


def test_probabilities_of_all_words_sum_to_one(docs):
    counts = language_model.word_counts(docs)
    model = language_model.train(docs, counts)
    rows = counts.toArrow()
    hashes, slots = rows.column("word").to_numpy().view(np.uint64), rows.column("slot").to_numpy().astype(np.int64)
    leaves, known = model.look_up(hashes, slots)
    assert (known == rows.column("count").to_numpy()).all()
    shares = np.bincount(leaves, 10 ** model.within_leaf(leaves, known, slots), language_model.LEAVES)
    # in a shared leaf, one unseen word is left
    shares[language_model.HEAD:] += 0.1 / model.shared_mass
    used = np.concatenate([np.arange(min(len(hashes), language_model.HEAD)), np.arange(language_model.HEAD, language_model.LEAVES)])
    assert np.allclose(shares[used], 1)
    for state in np.random.default_rng(1).normal(size=(3, language_model.HIDDEN)).astype(np.float32):
        every = np.arange(language_model.LEAVES)
        logs = model.net.losses(np.tile(state, (len(every), 1)), every)[0].astype(float)
        assert abs(np.exp(logs).sum() - 1) < 1e-3


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(6)
    net = language_model.Recurrent(rng.integers(0, 50, language_model.LEAVES).astype(float))
    for name in net.NAMES:
        setattr(net, name, getattr(net, name).astype(np.float64))
    after, wanted = rng.normal(size=(40, language_model.HIDDEN)), rng.integers(0, language_model.LEAVES, 40)
    _, back, slopes = net.losses(after, wanted, learn=True)
    loss = lambda: -net.losses(after, wanted)[0].astype(np.float64).sum()
    for _ in range(20):
        k = int(rng.integers(0, language_model.LEVELS))
        met, slope = slopes[f"branch{k}"]
        n, i, j = int(rng.integers(0, len(met))), int(rng.integers(0, language_model.HIDDEN)), int(rng.integers(0, language_model.BRANCHES))
        weights, change = getattr(net, f"branch{k}"), []
        for step in (1e-2, -2e-2):
            weights[met[n], i, j] += step
            change.append(loss())
        weights[met[n], i, j] += 1e-2
        assert abs((change[0] - change[1]) / 2e-2 - slope[n, i, j]) < 2e-2
    change = []
    for step in (1e-2, -2e-2):
        after[3, 5] += step
        change.append(loss())
    assert abs((change[0] - change[1]) / 2e-2 - back[3, 5]) < 2e-2


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(7)
    net = language_model.Recurrent(np.ones(language_model.LEAVES))
    given, wanted = rng.integers(0, 30, (6, 3)), rng.integers(0, 30, (6, 3))
    fresh, used = np.zeros((6, 3), bool), np.ones((6, 3), bool)
    fresh[0] = fresh[3, 1] = True
    state = np.zeros((3, language_model.HIDDEN), np.float32)
    loss = lambda: -float(net.losses(net.forward(given, fresh, state)[0].reshape(-1, language_model.HIDDEN), wanted.ravel())[0].astype(np.float64).sum())
    before, seen = net.carry.copy(), {}
    net.learn(given, wanted, fresh, used, state, seen, rate=0.0)
    size = np.sqrt(seen["carry"] - np.float32(1e-5)) * given.size    # the size of each slope
    for i, j in rng.integers(0, [language_model.HIDDEN, 3 * language_model.HIDDEN], (12, 2)):
        change = []
        for step in (3e-2, -3e-2):
            net.carry[i, j] = before[i, j] + step
            change.append(loss())
        net.carry[i, j] = before[i, j]
        assert abs(abs(change[0] - change[1]) / 6e-2 - size[i, j]) < 3e-2


def test_marginals_match_enumeration():
    rng = np.random.default_rng(2)
    odds, pairs = rng.normal(size=6), rng.normal(size=(2, 2))
    starts = np.array([True, False, False, True, False, False])
    tagged, _ = toxicity.marginals(odds, starts, pairs)
    for at in (0, 3):
        weight = {}
        for code in range(8):
            tags = [code >> k & 1 for k in range(3)]
            weight[code] = math.exp(sum(odds[at + k] * t for k, t in enumerate(tags)) + sum(pairs[a, b] for a, b in zip(tags, tags[1:])))
        for k in range(3):
            assert abs(tagged[at + k] - sum(w for c, w in weight.items() if c >> k & 1) / sum(weight.values())) < 1e-9


def test_classifiers_learn_and_take_odd_rows(spark):
    good, bad = "the plain words of a calm text about rivers and hills ", "BUY!! NOW!! grumble CLICK!! grumble "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 5)) for i in range(120)] + [(200, None), (201, ""), (201, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.range(120).selectExpr("id AS doc_id", "id % 2 AS label")
    score = {r.doc_id: r.score for r in quality.score(docs, quality.train(docs, labels)).collect()}
    assert all((score[i] > 0.5) == bool(i % 2) for i in range(120)) and 0 <= score[200] <= 1
    model = toxicity.train(docs, labels.selectExpr("doc_id", "1 - label AS label"))
    found = {r.doc_id: r for r in toxicity.toxic_spans(docs, model).collect()}
    assert all((found[i].score > 0.5) == (i % 2 == 0) for i in range(120)) and found[200].spans == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, label int")
    counts = language_model.word_counts(docs)
    results = [shingle_join.similar_groups(docs), repeats.remove_repeats(docs), secrets.find_secrets(docs),
               mixing.replicate(docs, mixing.tempered_targets(docs)), quality.score(docs, quality.train(docs, labels)),
               toxicity.toxic_spans(docs, toxicity.train(docs, labels)),
               language_model.likelihoods(docs, language_model.train(docs, counts), counts),
               embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>")),
               decontamination.contaminated(docs, spark.createDataFrame([], "item_id long, text string"))]
    assert [r.count() for r in results] == [0] * len(results)


def test_near_copies_link_across_cells(spark, monkeypatch):
    """Copies that drift away from one text, compared in many small cells, link as all pairs do."""
    monkeypatch.setattr(shingle_join, "BLOCK_ROWS", 16)
    rng = np.random.default_rng(5)
    base, rows = [f"w{i}" for i in range(80)], []
    for i in range(150):
        copy = list(base)
        for at in rng.integers(0, 80, rng.integers(1, 5)):
            copy[at] = f"new{i}-{at}"
        rows.append((i, " ".join(copy)))
    sets = [{tuple(t.split()[k:k + 5]) for k in range(76)} for _, t in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(rows)
    got = shingle_join.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(group))
