"""Small test corpora. All text is synthetic."""

import random

from pyspark.sql import functions as F

from tests.support import make_dataframe

DOCS_SCHEMA = "doc_id bigint, text string, source string"

_SYLLABLES = (
    "ba be bo da de di fa ke ko la li lu ma me no nu pa ri ro sa se ti to vé ün".split()
)
_SHORT_WORDS = "the of and to in is it a".split()

# Covers null ids, blank text, duplicate and conflicting rows, and a very long text and word.
EDGE_CASE_DOCS = [
    (None, "a text that has no id", "web"),
    (901, None, None),
    (902, "", "web"),
    (903, " \t\r\n", None),
    (904, "one", "web"),
    (905, "a repeated row with some words", "books"),
    (905, "a repeated row with some words", "books"),
    (906, "one id", "web"),
    (906, "two texts", "web"),
    (907, "名前 ☃ 😀\u00a0x \x00 É", None),
    (-908, " ".join(f"w{i}" for i in range(60_000)), "web"),
    (2**62, "x" * 300_000, "books"),
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "n key size chunk bucket shard slot place node kept class_id weight rule".split()
)


def word(rng):
    if rng.random() < 0.3:
        return rng.choice(_SHORT_WORDS)
    return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))


def generate_text(seed, n_words):
    rng, words = random.Random(seed), []
    while len(words) < n_words:
        sentence = [word(rng) for _ in range(rng.randint(5, 18))]
        words += [sentence[0].capitalize(), *sentence[1:-1], f"{sentence[-1]}."]
    return " ".join(words[:n_words])


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split(text):
    """Split text into words on ASCII whitespace."""
    return [token.decode() for token in (text or "").encode().split()]


def numbered(texts):
    return [(doc_id, text, "web") for doc_id, text in enumerate(texts)]


def deduplicate_texts_by_id(rows):
    """Return the lexicographically greatest text per non-null id, treating null text as empty."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, _ in rows if doc_id is not None)
    )


def with_conflicting_columns(df):
    edge_case_columns = {
        "row": F.create_map(F.lit("key"), df[0]),
        "_salt": F.lit("x"),
        "a.b": F.lit(1),
    }
    return df.withColumns(
        {name: df[0] for name in CONFLICTING_COLUMNS} | edge_case_columns
    )


def documents(spark, rows, n_partitions=3):
    return with_conflicting_columns(
        make_dataframe(spark, rows, DOCS_SCHEMA).repartition(n_partitions)
    )
