"""Small document tables that the tests build. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(words))


def table(spark, texts, sources=None):
    rows = [(i, t, "en", (sources or ["web"])[i % len(sources or [0])], None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts():
    """Null, empty, blank, repeated, one very long word, very many words."""
    return [None, "", "   ", prose(1), prose(1), "x" * 5_000, prose(2, 20_000), "\n\n", "Ünïcode ﬁ 漢字 😀 ok"]
