"""Byte-pair encoding and decoding of whole texts.

Words are encoded without replaying merges. An Aho-Corasick automaton lists the vocabulary's
tokens inside a word; from the left, the longest token is taken that is compatible with the one
before it, and a dead end steps back to the next shorter one. Two tokens are compatible when
merging their joined text would leave them as they are, and a sequence of compatible
neighbours is exactly the one that the merges give. Each position is left at most once, so the
work is linear in the word. Compatible pairs and encoded words are kept in tables.

Decoding copies every token's text out of one byte string through a table of offsets.

The tokenizer file is read once by the caller and shared with the tasks; it must describe a
byte-level vocabulary with an end-of-word suffix, as in CLIP's text encoder.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CACHED_WORDS = 150_000
LONGEST_CACHED = 32  # characters; longer runs seldom come again, and text without spaces would fill the tables with them
_LAST = "Ā"  # marks the end of a word inside the automaton's strings, outside the byte range


def byte_letters() -> dict[int, str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}


class Table(dict):
    """Results of ``compute`` by argument, filled in on demand and emptied when ``limit`` are held.

    Results for arguments longer than LONGEST_CACHED are not held, which bounds the table's bytes.
    """

    def __init__(self, compute, limit: int = CACHED_WORDS):
        self.compute, self.limit = compute, limit

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= LONGEST_CACHED:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


class WordTokenizer:
    """Encoder and decoder for one tokenizer description (the JSON text of the file)."""

    def __init__(self, description: str):
        import ahocorasick
        import regex

        spec = json.loads(description)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        byte_of = {letter: chr(b) for b, letter in byte_letters().items()}

        def plain(token: str) -> str:
            last = token.endswith(suffix)
            return "".join(byte_of[c] for c in token[: len(token) - len(suffix) * last]) + _LAST * last

        self.merges: dict[tuple[int, int], int] = {}
        self.made_by: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(spec["model"]["merges"]):
            pair, token = (vocab[left], vocab[right]), vocab[left + right]
            self.merges[pair] = rank
            self.made_by.setdefault(token, (*pair, rank))
        texts = {plain(token): number for token, number in vocab.items() if self._stands(number)}
        self.automaton = ahocorasick.Automaton()
        for text, number in texts.items():
            self.automaton.add_word(text, (number, len(text)))
        self.automaton.make_automaton()
        self.sizes = {number: len(text) for text, number in texts.items()}
        # The longest token that starts each token.
        self.shorter = {
            number: next((texts[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in texts), None)
            for text, number in texts.items()
        }
        self.fits = Table(lambda pair: self._compatible(*pair))
        self.words = Table(lambda word: np.array(self._encode_word(word), "<u4").tobytes())
        self.runs = Table(self._encode_run)
        # Separators that Python's split() knows and the word pattern takes for ordinary characters.
        self.separators = regex.compile("[\x1c-\x1f]")

        self.special = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in spec["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # The word pattern as the tokenizer file has it.
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])

        names = dict(sorted({n: t for t, n in vocab.items()}.items()))
        names |= {t["id"]: t["content"] for t in spec["added_tokens"]}
        pieces = [f"{names.get(n, '')} ".encode() for n in range(max(names) + 1)]
        self.letters = np.frombuffer(b"".join(pieces), np.uint8)
        self.lengths = np.array([len(p) for p in pieces])
        self.offsets = np.cumsum(self.lengths) - self.lengths

    def _edge(self, token: int, side: int) -> Iterator[tuple[int, float]]:
        """The tokens along one edge of a token's merge tree, each with the rank of the merge that uses it up."""
        used = float("inf")
        while True:
            yield token, used
            if token not in self.made_by:
                return
            *parts, used = self.made_by[token]
            token = parts[side]

    def _compatible(self, left: int, right: int) -> bool:
        for a, a_used in self._edge(left, 1):
            for b, b_used in self._edge(right, 0):
                rank = self.merges.get((a, b))
                # Of equal ranks the leftmost merge goes first.
                if rank is not None and rank < a_used and rank <= b_used:
                    return False
        return True

    def _stands(self, token: int) -> bool:
        """Whether merging a token's own text gives the token back."""
        if token not in self.made_by:
            return True
        left, right, rank = self.made_by[token]
        for a, a_used in self._edge(left, 1):
            for b, b_used in self._edge(right, 0):
                other = self.merges.get((a, b))
                if other is not None and (a, b) != (left, right) and other < a_used and other <= b_used:
                    return False
        return True

    def _encode_word(self, word: str) -> list[int]:
        text = word.encode().decode("latin-1") + _LAST
        longest = [token for _, (token, _) in self.automaton.iter_long(text)]
        if sum(map(self.sizes.__getitem__, longest)) == len(text) and all(map(self.fits.__getitem__, zip(longest, longest[1:]))):
            return longest
        ids, starts, at, dead = [], [], 0, set()
        token = longest[0] if longest else None
        while at < len(text):
            while token is not None and (at + self.sizes[token] in dead or (ids and not self.fits[ids[-1], token])):
                token = self.shorter[token]
            if token is not None:
                ids.append(token)
                starts.append(at)
                at += self.sizes[token]
                token = self._longest_at(text, at)
            elif ids:
                dead.add(at)
                at, token = starts.pop(), self.shorter[ids.pop()]
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return ids

    def _longest_at(self, text: str, at: int) -> int | None:
        if at == len(text):
            return None
        end, (token, size) = next(self.automaton.iter_long(text, at), (-1, (None, 0)))
        return token if end + 1 - size == at else None

    def _encode_run(self, run: str) -> bytes:
        """The ids of a run of characters without white space."""
        plain = unicodedata.normalize("NFC", run).replace("Σ", "σ").lower()
        return b"".join(map(self.words.__getitem__, self.pattern.findall(plain)))

    def encode(self, text: str) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers."""
        out = []
        for part in self.parts.split(text) if "<|" in text else (text,):
            if part in self.special:
                out.append(self.special[part])
            elif self.separators.search(part):
                out.append(self._encode_run(part))
            else:
                out += map(self.runs.__getitem__, part.split())
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The tokens' texts as UTF-8, parted by single spaces (the tokenizer file names no decoder)."""
        tokens = np.frombuffer(ids, "<u4")
        lengths = self.lengths[tokens]
        ends = np.cumsum(lengths)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.offsets[tokens] - (ends - lengths), lengths)
        return self.letters[at[:-1]].tobytes()


@functools.lru_cache(maxsize=2)
def _tokenizer(description: str) -> WordTokenizer:
    return WordTokenizer(description)


def read_description(path: str | None = None) -> str:
    """The tokenizer file's text; the default is ``word_bpe_49k.json`` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def tokenize(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, ids, decoded`` of every row: token ids (array of int) and the text decoded from them.

    A null text counts as empty and gives no ids. Rows keep their number and order; repeated
    rows are encoded alike; other columns are ignored.
    """
    return _each(docs, tokenizer_path, id_col, text_col, _encoded, "ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer_path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256`` of every row, from the same encoder as ``tokenize``."""
    return _each(docs, tokenizer_path, id_col, text_col, _digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every text in the ``documents`` table."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"))


def _each(docs: DataFrame, path: str | None, id_col: str, text_col: str, columns, schema: str) -> DataFrame:
    # The vocabulary file has a fixed size, so every task may hold it.
    shared = docs.sparkSession.sparkContext.broadcast(read_description(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                part = batch.slice(first, 256)
                ids = [tokenizer.encode(t or "") for t in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns(tokenizer, ids)], names)

    kept = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"id {kept.schema['id'].dataType.simpleString()}, {schema}"
    names = [c.split()[0] for c in schema.split(", ")]
    return kept.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def _id_arrays(ids: list[bytes]) -> pa.Array:
    return pa.array([np.frombuffer(i, "<i4") for i in ids], pa.list_(pa.int32()))


def _encoded(tokenizer: WordTokenizer, ids: list[bytes]) -> list[pa.Array]:
    return [_id_arrays(ids), pa.array([tokenizer.decode(i).decode() for i in ids], pa.string())]


def _digests(tokenizer: WordTokenizer, ids: list[bytes]) -> list[pa.Array]:
    return [
        pa.array([len(i) // 4 for i in ids], pa.int64()),
        pa.array([hashlib.sha256(i).hexdigest() for i in ids]),
        pa.array([hashlib.sha256(tokenizer.decode(i)).hexdigest() for i in ids]),
    ]
