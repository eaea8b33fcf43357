"""A fast encoder for byte-level tokenizer files whose ids follow the order of their merges."""

from __future__ import annotations

import functools
import json
from collections.abc import Callable
from itertools import chain

import numpy as np

from eventide.llm.tokens import byte_letters

# How byte-level tokenizers split a text before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ENCODED_AT_ONCE = 20_000


@functools.lru_cache(maxsize=2)
def byte_level_vocabulary(description: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The tokens' bytes and the special tokens' strings with their ids, from the tokenizer file's text."""
    spec = json.loads(description)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    byte_of = {letter: b for b, letter in byte_letters().items()}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}, special


@functools.lru_cache(maxsize=4)
def byte_level_encoder(description: str, with_special: bool) -> Callable[[list[str]], list[list[int]]]:
    """A function from texts to their ids; special tokens' strings are plain text unless ``with_special``."""
    from tiktoken import Encoding

    ranks, special = byte_level_vocabulary(description)
    encoding = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)

    def with_marks(text: str) -> list[int]:
        return encoding.encode(text, allowed_special="all") if any(s in text for s in special) else encoding.encode_ordinary(text)

    return lambda texts: list(map(with_marks if with_special else encoding.encode_ordinary, texts))


def flat_ids(encode: Callable[[list[str]], list[list[int]]], texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after the other, and how many each text has."""
    ids, sizes = [np.zeros(0, np.int32)], []
    for first in range(0, len(texts), ENCODED_AT_ONCE):
        part = encode(texts[first : first + ENCODED_AT_ONCE])
        sizes += map(len, part)
        ids.append(np.fromiter(chain.from_iterable(part), np.int32))
    return np.concatenate(ids), np.array(sizes, np.int64)
