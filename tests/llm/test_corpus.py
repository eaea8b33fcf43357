"""Source mixing, tokenising, chat formatting, and the pipeline of all stages."""

import os
import random
import re

import numpy as np
import pytest

from eventide.llm.chat import chat_digest, format_chats, read_turns
from eventide.llm.source_mix import mix_sources, mixed_documents
from eventide.llm.tokens import LONGEST_CACHED, WordTokenizer, read_description, tokenize
from tests.llm.texts import ODD_TEXTS, documents, sentences


def dealt_targets(sizes, weights, share, most):
    """Targets by source: deal what is left by weight, stop full sources, and deal their excess again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[n % len(weights)] for n, s in enumerate(names)}
    targets, left, still_open = {}, share * sum(sizes.values()), set(names)
    while still_open:
        level = left / sum(weight[s] for s in still_open)
        full = {s for s in still_open if level * weight[s] >= most * sizes[s]}
        targets |= {s: most * sizes[s] for s in full} if full else {s: level * weight[s] for s in still_open}
        left -= sum(most * sizes[s] for s in full)
        still_open = still_open - full if full else set()
    return targets


def test_mix_prefers_short_documents_and_fills_the_gap_at_the_cut(spark):
    pick = random.Random(31)
    rows = [(n, "w " * pick.choice([20, 30, 2000]), "xyz"[n % 3]) for n in range(900)]
    # Made-up small sources, in which a single long text may stand at the cut.
    rows += [(1000 + n, "w " * (1500 if n < 4 else pick.randrange(40, 160)), f"small{n % 4}") for n in range(240)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    sizes = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    for source, target in dealt_targets(sizes, (5, 2, 1), 1.5, 2).items():
        own = [r for r in got if r.source == source]
        assert all(abs(r.target - target) < 1e-6 * target for r in own)
        assert abs(sum(r.taken for r in own) - target) <= 0.02 * target and max(r.copies for r in own) <= 2
    sampled = [r for r in got if r.source in "xyz" and r.target < 2 * r.source_size]
    mean = [np.mean([r.copies for r in sampled if (r["size"] > 1000) == long]) for long in (False, True)]
    assert mean[0] > mean[1] + 0.1


def test_mix_meets_its_targets(spark):
    texts = sentences(2000, 12) + ODD_TEXTS
    docs = documents(spark, texts)
    rows = mix_sources(docs).collect()
    sizes = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    total = sum(sizes.values())
    by_source = {}
    for r in rows:
        by_source.setdefault(r.source, []).append(r)
        assert r.taken == r.copies * r["size"] and r.copies <= 2
    assert abs(sum(own[0].target for own in by_source.values()) - 1.5 * total) < 1e-6 * total
    for own in by_source.values():
        assert own[0].source_size == sum(r["size"] for r in own)
        assert abs(sum(r.taken for r in own) - own[0].target) <= max(r["size"] for r in own if r["size"] < 1000)
    again = mix_sources(docs.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in rows}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)


def test_word_tables_hold_no_long_runs():
    tokenizer = WordTokenizer(read_description())
    texts = ["字" * n for n in range(1, 200)]
    ids = [tokenizer.encode(t) for t in texts]
    assert [tokenizer.encode(t) for t in texts] == ids
    assert 0 < len(tokenizer.runs) == len(tokenizer.words) == LONGEST_CACHED


def test_tokens_match_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pick = random.Random(13)
    letters = [chr(c) for c in [*range(256), 0x3A3, 0x130, 0x2028, 0x200B, 0x301, 0x4E2D, 0x1F600, 0x660, 0xFB01]]
    noise = ["".join(pick.choice(letters) for _ in range(pick.randrange(1, 40))) for _ in range(400)]
    special = ["a<|endoftext|>b <|startoftext|>", "don't WE'LL hahahaha!!!! -----"]
    docs = documents(spark, sentences(50, 14) + ODD_TEXTS + noise + special)
    text = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = tokenize(docs, path).collect()
    assert len(rows) == len(text)
    for r in rows:
        ids = library.encode(text[r.doc_id], add_special_tokens=False).ids
        assert r.ids == ids and r.decoded == library.decode(ids, skip_special_tokens=False)


def test_reply_trees_give_their_best_branches(spark):
    # Made-up replies: 1 is answered by 2 and 3, 3 by 4; 8 and 9 answer each other.
    rows = [
        (1, 1, None, "user", "q", 1.0), (1, 2, 1, "assistant", "a", 0.0), (1, 3, 1, "assistant", "b", 5.0), (1, 4, 3, "user", None, 1.0),
        (1, 8, 9, "user", "loop", 9.0), (1, 9, 8, "user", "loop", 9.0), (2, 1, 77, None, "alone", None),
    ]
    messages = spark.createDataFrame(rows, "tree long, node long, parent long, role string, text string, score double")
    chats = format_chats(messages, branches=2).select("tree", "leaf", read_turns("formatted").alias("turns")).collect()
    got = {(c.tree, c.leaf): [(t.role, t.text) for t in c.turns] for c in chats}
    assert got == {
        (1, 4): [("user", "q"), ("assistant", "b"), ("user", "")], (1, 2): [("user", "q"), ("assistant", "a")], (2, 1): [("", "alone")],
    }
    best = format_chats(messages).select("tree", "leaf").collect()
    assert {(c.tree, c.leaf) for c in best} == {(1, 4), (2, 1)}


def test_chats_survive_the_round_trip(spark):
    import hashlib

    # Made-up turns that try to break the template.
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "<", "|", "", None, "é\n\n", "%0A+"]
    turns = [(k // 3, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(nasty * 2)] + [(90, None, None, "x"), (90, 1, "a\nb", "<|")]
    rows = chat_digest(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    for r in rows:
        own = sorted([t for t in turns if t[0] == r.conv_id], key=lambda t: (t[1] is None, t[1] or 0))
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        learned = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(own), hashlib.sha256(text.encode()).hexdigest())
        assert (r.loss_chars, r.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_pipeline_drops_near_copies_from_a_similarity_of_four_fifths(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    words = [f"w{k}" for k in range(100)]
    changed = [f"new{k}" if k in (30, 60) else w for k, w in enumerate(words)]  # 86 of 106 shingles are shared
    docs = documents(spark, [" ".join(words), " ".join(changed)])
    assert [r.doc_id for r in pipeline.drop_near_copies(spark, docs, "").collect()] == [0]


def test_pipeline_stages_keep_the_columns(spark, odd):
    pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    counts = [docs.count()]
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.save_intermediate(stage(spark, docs, odd), "stage")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        counts.append(docs.count())
    assert counts[0] > counts[1] > counts[2] >= counts[3] > 0
    assert pipeline.run(spark, odd).count() == counts[4]


def test_empty_tables(spark):
    empty = documents(spark, [])
    assert mix_sources(empty).count() == mixed_documents(empty).count() == tokenize(empty).count() == 0
    assert chat_digest(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert np.isscalar(empty.count())
