import random

import pytest

from tallymill.llm.repeated_spans import remove_repeats, find_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    deduplicate_texts_by_id,
    documents,
    apply_random_edits,
    numbered,
    generate_text,
    split,
)
from tests.support import assert_rows


def brute_force_span_removal(rows, window):
    seen = set()
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        words, removed = split(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        cleaned_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )
        yield doc_id, len(words), len(removed), sorted(removed), cleaned_text


def assert_equals_brute_force(spark, rows, window):
    cleaned_df = remove_repeats(documents(spark, rows), window)
    actual = [
        (
            doc_id,
            n_words,
            n_removed,
            [pos for span in spans for pos in range(*span)],
            text,
        )
        for doc_id, n_words, n_removed, spans, text in cleaned_df.collect()
    ]
    assert sorted(actual) == list(brute_force_span_removal(rows, window))


def test_handles_duplicates_shared_passages_periodic_text_and_edge_cases(
    spark, monkeypatch
):
    monkeypatch.setattr("tallymill.llm.chunks.CHUNK_BYTES", 20_000)
    original = generate_text(0, 300)
    passage = generate_text(1, 60).split()
    texts = [original] * 30 + [
        apply_random_edits(original, seed, 3) for seed in range(30)
    ]
    texts += [
        f"{generate_text(n, n)}\n{'  '.join(passage[:n])} {generate_text(-n - 99, 5)}"
        for n in range(18, 60)
    ]
    texts += ["la " * 19, "lo " * 20, "li " * 21, "tic tac toe " * 40, original.upper()]
    random.Random(0).shuffle(texts)
    assert_equals_brute_force(spark, numbered(texts) + EDGE_CASE_DOCS, 20)


@pytest.mark.parametrize("window", [2, 9])
def test_handles_highly_branched_graph(spark, window):
    rng = random.Random(window)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(25))) for _ in range(60)]
    assert_equals_brute_force(spark, numbered(texts), window)


def test_path_compaction_stops_at_branch_nodes(spark):
    texts = ["x a b c d e f y", "z a b c d e f", "p d e f q"]
    paths_df = find_repeated_passages(documents(spark, numbered(texts)), 3)
    assert_rows(paths_df, [(0, 1, 5, 2), (0, 4, 3, 3)])
