"""Fill-in-the-middle texts against string slicing, and their exact way back."""

import hashlib
import random
import re

import pytest

from eventide.llm.fill_in_middle import Choice, Piece, Sentinels, cut, fill_in_middle, restore


def plain_version(key, text: str | None) -> tuple:
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"7:{key}".encode()).hexdigest()
    h = [int(digits[k * 8 : k * 8 + 8], 16) for k in range(4)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", None, None, text
    first, second = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:first]), "".join(lines[first:second]), "".join(lines[second:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts() -> list[str | None]:
    # Made-up texts with broken sentinels, several kinds of line ends and wide characters.
    random.seed(8)
    parts = ["a", "é", "中", "😀", "\n", "\n", "\r", "<", "P", ">", "<P", "M>", " ", " "]
    made = ["".join(random.choices(parts, k=random.randint(0, 40))) for _ in range(600)]
    return [*made, None, "", "\n", "\n\n", "x", "a<M>b\n", "line\n" * 50_000, made[0]]


def test_matches_slicing_and_restores(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, output string").repartition(3)
    got = {r.doc_id: r for r in restore(fill_in_middle(docs)).collect()}
    outputs = {r.doc_id: r.output for r in fill_in_middle(docs).collect()}
    assert len(got) == len(rows)
    for i, text in rows:
        r, want = got[i], plain_version(i, text)
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, outputs[i]) == want
        assert r.output_sha256 == hashlib.sha256(want[-1].encode()).hexdigest()
        assert r.text == (text or "") and r.text_sha256 == hashlib.sha256(r.text.encode()).hexdigest()


def test_rates_decide_the_form(spark):
    docs = spark.createDataFrame([(i, f"a\nb{i}") for i in range(400)], "doc_id long, text string")
    forms = [r.form for r in fill_in_middle(docs, Choice(rate=50, suffix_first=0)).collect()]
    assert set(forms) == {"plain", "psm"} and 140 < forms.count("plain") < 260


def test_cut_splits_descriptors():
    pieces = [Piece(0, 5, 9), Piece(1, 0, 3)]
    assert cut(pieces, [0, 4]) == [[], [Piece(0, 5, 9)], [Piece(1, 0, 3)]]
    assert cut(pieces, [2, 5]) == [[Piece(0, 5, 7)], [Piece(0, 7, 9), Piece(1, 0, 1)], [Piece(1, 1, 3)]]


@pytest.mark.parametrize("marks", [("", "b", "c"), ("ab", "bc", "x"), ("aa", "x", "y"), ("xay", "a", "b")])
def test_ambiguous_sentinels_are_refused(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_empty_table(spark):
    assert restore(fill_in_middle(spark.createDataFrame([], "doc_id string, text string"))).count() == 0
