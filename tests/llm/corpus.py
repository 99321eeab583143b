"""Helpers for building small synthetic test corpora."""

import re


def documents(spark, texts):
    """Create a documents DataFrame from (id, text) pairs or plain texts, which use their zero-based index as ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def words(rng, count, vocabulary=5_000):
    """Sample random words from a distribution heavily skewed toward the start of the vocabulary."""
    return [f"w{int(vocabulary ** rng.random())}" for _ in range(count)]


def replace_random_words(rng, original, n_edits):
    """Return a copy of a word list with up to `n_edits` randomly chosen words replaced by new ones."""
    edited = list(original)
    for index in rng.sample(range(len(edited)), min(n_edits, len(edited))):
        edited[index] = f"x{rng.getrandbits(40)}"
    return edited


def uses_python_workers(df):
    """Return whether a DataFrame's physical plan runs Python on the executors."""
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )


def make_adversarial_texts(rng, count):
    """Generate synthetic texts that mix varied whitespace, punctuation, Unicode scripts and special tokens."""
    fragments = [
        *"az Z9'.,\n\t\r  ",
        *(
            "the",
            "'s",
            "'ll",
            "...",
            "\n\n",
            ";\r",
            "word",
            "É",
            "é",
            "é",
            "Σ",
            "İ",
            "ß",
            "日本",
            "🙂",
            "\x00",
            "\x1f",
        ),
        *(
            "\x85",
            "\xa0",
            " ",
            " ",
            " ",
            "　",
            "—",
            "<|endoftext|>",
            "<s>",
            "</s>",
            "<0x0A>",
        ),
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(count)]
