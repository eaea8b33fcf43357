"""Small made-up texts for the tests: random words, copies, edited copies, and odd cases."""

import random

SCHEMA = "doc_id long, text string, source string, id string, key string, label int, size int"


def sentences(n: int, seed: int, words: int = 60) -> list[str]:
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abdeilmnorstu") for _ in range(pick.randrange(2, 8))) for _ in range(400)]
    return [" ".join(pick.choice(vocabulary) for _ in range(pick.randrange(1, words))) for _ in range(n)]


def edited(text: str, seed: int, edits: int) -> str:
    pick, words = random.Random(seed), text.split()
    for _ in range(edits):
        words[pick.randrange(len(words))] = f"new{pick.randrange(1000)}"
    return " ".join(words)


ODD_TEXTS = [None, "", "   \n\t", "Ä É", "one", "ONE", "two words", "a " * 30_000, "x" * 50_000, "same text here today ok", "Same Text here today OK"]


def documents(spark, texts: list):
    """A documents table whose other columns bear names the operators use inside."""
    sources = [None, "b", "a", "Ü"]
    rows = [(k * 3 % 10_007, t, sources[k % 4], "x", "y", None, 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)
