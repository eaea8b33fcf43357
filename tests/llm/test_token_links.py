"""Token links of two tokenizers against a plain version that works text by text."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from eventide.llm.token_links import align, byte_level_tokens, link_tokens, piece_tokens, token_link_counts

# Made-up texts that mix letters, spaces of several kinds, control characters and special tokens' strings.
PARTS = ["a", "be", "é", "à", " ", " ", "  ", "\n", "\t", " ", "　", "'s", "12", ".", "”", "\x1c", "<|endoftext|>", "中", "​", "▁", "====", "The", "ing"]


def tokenizer_paths() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def texts(n: int) -> list[str | None]:
    random.seed(5)
    made = ["".join(random.choices(PARTS, k=random.randint(0, 30))) for _ in range(n)]
    return [*made, None, "", " ", "a ", "=" * 5000, "word " * 3000, "x\x00y", made[0]]


def plain_groups(text: str | None, tokenizer, pieces) -> list[tuple[list[int], list[int]]]:
    if not text:
        return []
    from eventide.llm.tokens import byte_letters

    byte_of = {letter: b for b, letter in byte_letters().items()}
    a = tokenizer.encode(" " + text, add_special_tokens=False)
    b = pieces.encode(text)
    bytes_a = [bytes(byte_of[c] for c in t) for t in a.tokens]
    bytes_b = [
        bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b
    ]
    if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
        return []
    ends_a, ends_b = np.cumsum([len(t) for t in bytes_a]), np.cumsum([len(t) for t in bytes_b])
    common = sorted(set(ends_a) & set(ends_b))
    groups, before = [], 0
    for end in common:
        groups.append(([i for i, e in zip(a.ids, ends_a) if before < e <= end], [i for i, e in zip(b, ends_b) if before < e <= end]))
        before = end
    return groups


@pytest.mark.parametrize("common", [500_000, 40, 0])
def test_links_match_plain_version(spark, common):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = tokenizer_paths()
    tokenizer, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    tokenizer.encode_special_tokens = True
    rows = list(enumerate(texts(300)))
    groups = {i: plain_groups(t, tokenizer, pieces) for i, t in rows}
    links = {i: Counter((a, b) for g in gs for a in g[0] for b in g[1]) for i, gs in groups.items()}
    held = Counter(pair for c in links.values() for pair in c)
    highest = defaultdict(int)
    for (a, _), n in held.items():
        highest[a] = max(highest[a], n)
    want = {}
    for i, gs in groups.items():
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in gs)
        want[i] = (
            sum(len(a) for a, _ in gs), sum(len(b) for _, b in gs), len(gs), links[i].total(),
            sum(n for p, n in links[i].items() if held[p] == highest[p[0]]), sum(n * held[p] for p, n in links[i].items()),
            hashlib.sha256(written.encode()).hexdigest() if gs else "",
        )
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, pairs string").repartition(3)
    linked = link_tokens(docs, *paths)
    got = token_link_counts(linked, pieces.get_piece_size(), common).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) == want[r.id], repr(rows[r.id][1])


def test_align_finds_every_common_end():
    random.seed(3)
    for _ in range(500):
        size = random.randint(1, 60)
        a, b = (sorted({*random.sample(range(1, size + 1), random.randint(0, size)), size}) for _ in range(2))
        if random.random() < 0.5:  # long one-to-one stretches
            b = sorted({*a[: len(a) // 2], *b[len(b) // 2 :], size})
        common = sorted(set(a) & set(b))
        ends_a, ends_b = align(a, b)
        assert [a[i - 1] for i in ends_a] == common == [b[j - 1] for j in ends_b]


def test_large_groups_count_their_equal_ids():
    from eventide.llm.token_links import _pairs

    ids_a, ids_b = np.array([1] * 90 + [2] * 10 + [5]), np.array([3] * 60 + [4] + [6])
    pairs, times, ends = _pairs(ids_a, ids_b, np.array([100, 101]), np.array([61, 62]), 10)
    assert dict(zip(pairs.tolist(), times.tolist())) == {13: 5400, 14: 90, 23: 600, 24: 10, 56: 1}
    assert ends.tolist() == [4, 5]


def test_empty_table(spark):
    linked = link_tokens(spark.createDataFrame([], "doc_id long, text string"), *tokenizer_paths())
    assert token_link_counts(linked, 32000).count() == 0


def test_encoders_spell_their_tokens():
    paths = tokenizer_paths()
    first = byte_level_tokens(open(paths[0], encoding="utf-8").read())
    second = piece_tokens(open(paths[1], "rb").read())
    for encoder in (first, second):
        ids = encoder.encode([" plain words"])[0]
        assert b"".join(encoder.letters[encoder.offsets[i] : encoder.offsets[i] + encoder.lengths[i]].tobytes() for i in ids) == b" plain words"
