"""Small document tables with odd rows; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, score string, n_tokens string, node string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ka", "to", "mi", "re", "sul", "ben"]) for _ in range(rng.randint(1, 4)))
                    for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, letterless, repeated, very long and mixed texts."""
    long_word = "x" * 300_000
    return [None, "", " \n\t ", "12 !? 34", "one", "one", "It's a TEST, don't panic.", "ΟΔΟΣ İstanbul é ½ 日本語 🤗",
            "a<|endoftext|>b " * 3, prose(1, 300), prose(1, 300), prose(2, 30_000), long_word, "na " * 5_000]


def documents(spark, texts=None, lang="xx"):
    """Documents whose extra columns have the names of the operators' own columns."""
    rows = [(k, text, lang, "s", "n", "o") for k, text in enumerate(odd_texts() if texts is None else texts)]
    return spark.createDataFrame(rows, SCHEMA)
