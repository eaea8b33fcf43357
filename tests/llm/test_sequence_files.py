"""Sequence files: exact ids in order, random access, and files of lost tasks left out."""

import os
import random
import zlib

import numpy as np
import pytest

from eventide.llm.sequence_files import SequenceFile, read_text_digests, write_sequences


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts() -> list[str | None]:
    # Made-up texts that mix kinds of white space and a special token's string.
    random.seed(4)
    parts = ["a", "be", "é", " ", "  ", "\n", "\t", " ", "　", "'s", "12", "<|endoftext|>", "中"]
    made = ["".join(random.choices(parts, k=random.randint(0, 60))) for _ in range(500)]
    return [*made, None, "", " ", "word " * 9000, "x" * 3000]


@pytest.mark.parametrize("rows", [2, 256])
def test_files_hold_every_text_in_order(spark, tmp_path, rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path())
    numbered = [(7 * i - 900, t) for i, t in enumerate(texts())]
    shuffled = random.Random(1).sample(numbered, len(numbered))
    docs = spark.createDataFrame([(i, t, 0) for i, t in shuffled], "doc_id long, text string, start int").repartition(4)
    folder = str(tmp_path / "sequences")
    files = write_sequences(docs, folder, tokenizer_path(), length=64, rows=rows)
    # A file that no finished task reports, as a lost task leaves it behind.
    (tmp_path / "sequences" / "000000-lost.arrow").write_bytes(b"incomplete")

    want, stream = {}, []
    for i, text in numbered:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        want[i] = (len(stream), len(ids), zlib.crc32(ids))
        stream += ids.tolist()
    got = {r.id: (r.start, r.n_tokens, r.ids_crc32) for r in read_text_digests(files, "long").collect()}
    assert got == want

    read = []
    for row in files.orderBy("place").collect():
        assert row.start == len(read)
        with SequenceFile(row.file) as sequences:
            for k in random.sample(range(len(sequences)), len(sequences)):
                ids, mask = sequences[k]
                assert len(ids) == len(mask) == 64 and not ids.flags.owndata
            for ids, mask in (sequences[k] for k in range(len(sequences))):
                read += ids[mask.to_numpy(zero_copy_only=False)].tolist()
    assert read == stream


def test_empty_table(spark, tmp_path):
    files = write_sequences(spark.createDataFrame([], "doc_id string, text string"), str(tmp_path / "none"), tokenizer_path())
    assert read_text_digests(files, "string").count() == 0


def test_equal_and_null_ids(spark, tmp_path):
    docs = spark.createDataFrame([("b", "one"), ("b", "one"), (None, "two"), ("a", None)], "doc_id string, text string")
    rows = read_text_digests(write_sequences(docs, str(tmp_path / "ids"), tokenizer_path()), "string").orderBy("start").collect()
    assert [r.id for r in rows] == [None, "a", "b", "b"] and rows[2].ids_crc32 == rows[3].ids_crc32
