"""Helpers for building small synthetic corpora."""

import random
import string

from pyspark.sql.functions import lit

from tests.helpers import frame

# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "row it score kept count lines dropped n_dropped text_hash matches spans found loose standard "
    "node root bucket n_tokens payload digest original vector id shard a.b `c"
).split()


def documents(spark, records):
    return frame(spark, records, "doc_id long, text string")


def with_clashing_columns(df):
    return df.withColumns({name: lit(name) for name in CLASHING_NAMES})


def preserves_clashing_columns(df):
    return all(
        list(row[-len(CLASHING_NAMES) :]) == CLASHING_NAMES for row in df.collect()
    )


def random_words(seed, n_words):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
        for _ in range(n_words)
    ]


def random_text(seed, n_words=60):
    return " ".join(random_words(seed, n_words))


def replace_random_words(text, seed, n_edits):
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index, word in zip(
        rng.sample(range(len(words)), n_edits), random_words(f"edit {seed}", n_edits)
    ):
        words[index] = word
    return " ".join(words)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
