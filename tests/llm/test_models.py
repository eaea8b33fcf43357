"""Learnt scores: accuracy on texts held out, exact sums, and odd inputs."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from eventide.llm import suffix_tree
from eventide.llm.quality import score_quality
from eventide.llm.secrets import scan_secrets, secret_candidates
from eventide.llm.suffix_tree import DISCOUNT, DIVERGENCE, LEAST, score_texts
from eventide.llm.toxicity import marginals, score_toxicity
from tests.llm.texts import ODD_TEXTS, documents, sentences


def labels(spark, rows, name):
    return spark.createDataFrame(rows, f"doc_id long, {name} int, text string")


def accuracy(scored, truth):
    rows = [(r.predicted, truth[r.doc_id]) for r in scored.collect() if r.doc_id in truth]
    return sum(p == t for p, t in rows) / len(rows)


def test_quality_rules_generalise(spark):
    good = sentences(300, 5)
    bad = [" ".join([t.split()[0]] * 40) if k % 4 < 2 else t.upper().replace(" ", "!! ") + " !!" for k, t in enumerate(sentences(200, 6))]
    texts = good + bad + ODD_TEXTS
    docs = documents(spark, texts)
    truth = {r.doc_id: int(k < 300) for k, r in enumerate(docs.collect()) if k < 500 and len((r.text or "").split()) > 3}
    table = labels(spark, [(i, t, None) for i, t in truth.items()], "quality")
    scored = score_quality(docs, table, F.col("doc_id") % 2 == 0)
    held_out = {i: t for i, t in truth.items() if i % 2}
    assert accuracy(scored, held_out) > 0.95
    assert scored.count() == len(texts)
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()


def test_toxic_words_are_found_with_their_offsets(spark):
    # "grobnak" and "vlurt..." are made-up insults.
    pick, texts, truth = random.Random(7), [], []
    for text in sentences(600, 8):
        words = text.split()
        truth.append(int(pick.random() < 0.3))
        if truth[-1]:
            for _ in range(3):
                words.insert(pick.randrange(len(words) + 1), pick.choice(["Grobnak!", f"vlurt{pick.choice('abcdefg')}"]))
        texts.append("é " + " ".join(words))
    docs = documents(spark, texts + ODD_TEXTS)
    rows = docs.collect()
    truth = {r.doc_id: t for r, t in zip(rows, truth)}
    scored = score_toxicity(docs, labels(spark, [(i, t, None) for i, t in truth.items()], "toxic"), F.col("doc_id") % 2 == 0)
    found = {r.doc_id: r for r in scored.collect()}
    assert len(found) == len(rows)
    held_out = [i for i in truth if i % 2]
    assert sum(found[i].predicted == truth[i] for i in held_out) / len(held_out) > 0.97
    text = {r.doc_id: r.text for r in rows}
    words = Counter(text[i][s.start : s.end].lower()[:5] for i in truth for s in found[i].spans)
    assert words["grobn"] + words["vlurt"] > 0.95 * sum(words.values())


def test_marginals_match_enumeration():
    random_ = np.random.default_rng(3)
    evidence, offsets, moves = random_.normal(size=9) * 2, np.array([0, 4, 4, 5, 9]), random_.normal(size=(2, 2))
    got = marginals(evidence, offsets, moves)
    for a, b in zip(offsets[:-1], offsets[1:]):
        total = np.zeros(b - a)
        norm = 0.0
        for code in range(1 << (b - a)):
            tags = [(code >> k) & 1 for k in range(b - a)]
            weight = math.exp(sum(evidence[a + k] * t for k, t in enumerate(tags)) + sum(moves[u, v] for u, v in zip(tags, tags[1:])))
            norm += weight
            total += weight * np.array(tags)
        assert np.allclose(got[a:b], total / norm) or a == b


def test_base_scores_match_counting(spark):
    docs = documents(spark, sentences(200, 9) + ["hot words again"] * 100 + ODD_TEXTS)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(lower)) + [None] for r in docs.collect()}
    counts = Counter(w for i, words in tokens.items() if i % 5 for w in words)
    total, distinct = sum(counts.values()), len(counts)
    rows = score_texts(docs, F.col("doc_id") % 5 != 0).collect()
    assert len(rows) == len(tokens)
    for r in rows:
        words = tokens[r.doc_id]
        want = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in words)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id % 5 == 0, len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(want)
    assert sum(r.score for r in rows if r.held_out) > sum(r.base_score for r in rows if r.held_out)


def tree_scores(tokens: dict[int, list], training: set[int]) -> dict[int, float]:
    """Brute force: log10 probability of each text under the suffix tree, one context at a time.

    ``grown`` maps a context to its next words' probabilities and the factor for all other words.
    """
    learnt = [["<"] + tokens[i] for i in training]
    count = Counter(tuple(t[a:b]) for t in learnt for a in range(len(t)) for b in range(a + 1, len(t) + 1))
    words = Counter(w for t in learnt for w in t[1:])
    norm = sum(words.values()) + 0.5 * (len(words) + 1)
    grown, level = {}, [(w,) for w in [*words, "<"] if w is not None]

    def below(context, word):
        """Probability of a word held by the next shorter context; None if that does not hold it."""
        if len(context) == 1:
            return (words[word] + 0.5) / norm if words[word] > 1 else None
        return grown[context[1:]][0].get(word)

    after = {}
    for run in count:
        if len(run) > 1:
            after.setdefault(run[:-1], []).append(run[-1])
    while level:
        kept = []
        for c in level:
            if count[c] < LEAST or (len(c) > 1 and c[1:] not in grown):
                continue
            held = {w: n for w in after.get(c, []) if (n := count[c + (w,)]) > 1 and below(c, w) is not None}
            if not held:
                continue
            total, seen = count[c], sum(held.values())
            backoff = math.log((total - seen + DISCOUNT * len(held)) / total / max(1 - sum(below(c, w) for w in held), 1e-12))
            gain = sum(n * math.log((n - DISCOUNT) / total / below(c, w)) for w, n in held.items()) + (total - seen) * backoff
            if gain >= DIVERGENCE * len(held):
                grown[c] = {w: (n - DISCOUNT) / total for w, n in held.items()}, math.exp(backoff)
                kept.append(c)
        level = [run for run in count if len(run) > 1 and len(run) == len(kept[0]) + 1 and run[1:] in grown and None not in run] if kept else []

    def probability(before, word):
        context = next((before[k:] for k in range(len(before)) if all(before[j:] in grown for j in range(k, len(before)))), ())
        factor = 1.0
        while context:
            held, backoff = grown[context]
            if word in held:
                return factor * held[word]
            factor, context = factor * backoff, context[1:]
        return factor * (words[word] + 0.5) / norm

    return {i: sum(math.log10(probability(tuple(["<"] + t[:k]), w)) for k, w in enumerate(t)) for i, t in tokens.items()}


def test_tree_scores_match_brute_force_with_and_without_shuffled_runs(spark, monkeypatch):
    # Made-up texts from few words, so that contexts of several words are kept.
    pick = random.Random(21)
    phrases = ["a b c d", "b c a a", "d d b", "x c d a b", "c a"]
    texts = [" ".join(pick.choice(phrases) for _ in range(pick.randrange(1, 7))) for _ in range(120)] + ["new a b", "", "a"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    want = tree_scores({i: [*t.split(), None] for i, t in enumerate(texts)}, {i for i in range(len(texts)) if i % 5})
    monkeypatch.setattr(suffix_tree, "PART_WORDS", 100)
    for common_runs in (0, 40, 500_000):
        got = {r.doc_id: r.score for r in score_texts(docs, F.col("doc_id") % 5 != 0, common_runs=common_runs).collect()}
        assert got == pytest.approx(want)


def test_runs_to_look_up_are_kept_for_a_share_of_the_texts_at_a_time(spark, monkeypatch):
    kept, save = [], suffix_tree.save_intermediate

    def counted(table, name):
        saved = save(table, name)
        if name == "text-sums":
            kept.append(saved.count())
        return saved

    monkeypatch.setattr(suffix_tree, "PART_WORDS", 100)
    monkeypatch.setattr(suffix_tree, "save_intermediate", counted)
    docs = spark.createDataFrame(list(enumerate(sentences(200, 22))), "doc_id long, text string")
    assert score_texts(docs, F.col("doc_id") % 5 != 0, common_runs=0).count() == sum(kept) == 200
    assert max(kept) < 100


def test_runs_to_look_up_are_not_copied():
    runs, places = np.arange(100_000), np.ones(100_000, np.int32)
    lookups = pa.table({"slice": list(range(40)), "runs": [runs.tobytes()] * 40, "places": [places.tobytes()] * 40})
    terms = pa.table({"run": [5, 7], "base": [1.0, 0.0], "gain": [0.5, 0.25]})
    tracemalloc.start()
    found = suffix_tree._looked_up(lookups, terms)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.column("slice").to_pylist() == list(range(40))
    assert {np.frombuffer(g).tobytes() for g in found.column("gain").to_pylist()} == {np.array([0.5, 0.25]).tobytes()}
    assert peak < lookups.nbytes / 4


def test_rare_words_are_contexts_in_a_large_corpus(spark):
    # Made-up words: a pair seen 16 times among more than a million others.
    texts = ["some other words " * 20_000] * 20 + ["amber zither"] * 16 + ["amber zither", "zither amber"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") < 36).collect()}
    assert scores[36].base_score == pytest.approx(scores[37].base_score)
    assert scores[36].score > scores[37].score + 3


def test_secret_scan_learns_from_findings(spark):
    # Made-up credentials and numbers.
    pick = random.Random(10)
    secret = lambda: "".join(pick.choice("0123456789abcdef") for _ in range(40))
    number = lambda: "4" + "".join(pick.choice("0123456789") for _ in range(15))
    known = [(secret(), 1) for _ in range(60)] + [(number(), 0) for _ in range(60)]
    fresh = [(secret(), 1) for _ in range(30)] + [(number(), 0) for _ in range(30)]
    texts = [f'{t} token = "{x}" and' if y else f"{t} {x} {t}" for t, (x, y) in zip(sentences(180, 11), known + fresh)]
    docs = documents(spark, texts + ODD_TEXTS)
    truth = {r.doc_id: y for r, (_, y) in zip(docs.collect(), known + fresh)}
    findings = spark.createDataFrame(known, "finding string, label int")
    rows = [r for r in scan_secrets(docs, findings).collect() if r.length in (16, 40)]
    assert len(rows) == 180 and all(r.predicted == truth[r.doc_id] for r in rows)


def test_every_assigned_value_is_judged(spark):
    # Made-up credentials.
    texts = {
        'password = "hunter2!"': ["hunter2!"],
        "é key: correcthorse, then": ["correcthorse"],
        '{"pass": "two words", "pin":"12"}': ["two words", "12"],
        "PASSWORD=p@ss;w0rd next": ["p@ss;w0rd"],
        "id abcdefgh1234== end": ["abcdefgh1234=="],
        "token='QWxhZGRpbjpvcGVu=='": ["QWxhZGRpbjpvcGVu=="],
        "at 12:30 x == y, a <= b": [],
        'unclosed = "left open': ["left"],
        "=": [],
        "key =": [],
        "value": [],  # the assignment before it belongs to another text
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {}
    for r in secret_candidates(docs).orderBy("start").collect():
        found.setdefault(r.id, []).append(r)
    for i, (text, want) in enumerate(texts.items()):
        assert [r.finding for r in found.get(i, [])] == want, text
        assert all(text[r.start :].startswith(r.finding) for r in found.get(i, []))
    assert [found[i][0].before for i in (0, 1, 3, 5)] == ["password", "key", "password", "token"]


def test_secret_scan_finds_short_passwords(spark):
    # Made-up passwords of 8 characters and keys without digits, among ordinary settings.
    pick = random.Random(12)
    draw = lambda letters, n: "".join(pick.choice(letters) for _ in range(n))
    kinds = [lambda: ("password", draw("abcXYZ0189!", 8), 1), lambda: ("key", draw("abcdefghQRSTUVWXYZ", 14), 1), lambda: ("colour", pick.choice(["blue", "green", "red"]) + draw("ab", 3), 0)]
    rows = [kinds[k % 3]() for k in range(240)]
    docs = spark.createDataFrame([(i, f'{name} = "{value}"') for i, (name, value, _) in enumerate(rows)], "doc_id long, text string")
    findings = spark.createDataFrame([(value, label) for _, value, label in rows[:150]], "finding string, label int")
    scored = {r.doc_id: r.predicted for r in scan_secrets(docs, findings).collect()}
    assert len(scored) == 240
    assert sum(scored[i] == rows[i][2] for i in range(150, 240)) >= 86


def test_models_without_examples(spark):
    docs, none = documents(spark, ["some text", None]), lambda name: labels(spark, [], name)
    assert score_quality(docs, none("quality"), F.lit(True)).count() == 2
    assert score_toxicity(docs, none("toxic"), F.lit(True)).where("predicted = 0").count() == 2
    assert score_texts(docs, F.lit(False)).where("n_known = 0").count() == 2
    assert scan_secrets(docs, spark.createDataFrame([], "finding string, label int")).count() == 0
    empty = documents(spark, [])
    assert score_quality(empty, none("quality"), F.lit(True)).count() == 0
    assert score_toxicity(empty, none("toxic"), F.lit(True)).count() == 0
    assert score_texts(empty, F.lit(True)).count() == 0
