import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallymill.llm import decontamination
from tallymill.llm.decontamination import (
    ContaminationRule,
    build_index,
    find_contamination,
    search_index,
    remove_spans,
)
from tallymill.llm.fm_index import FmIndex, build_suffix_array
from tallymill.sources.sinks import write_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    deduplicate_texts_by_id,
    documents,
    numbered,
    generate_text,
)
from tests.support import assert_rows, make_dataframe

ITEMS_SCHEMA = "item_id bigint, text string"


def normalize_and_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def brute_force_contamination(rows, items, window):
    ngram_index = {}
    for item_id, text in items:
        words = normalize_and_tokenize(text)
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            ngram_index.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in deduplicate_texts_by_id(rows).items():
        words = normalize_and_tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + length])):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(map(str, matched_ids)), is_contaminated


def assert_equals_brute_force(findings, rows, items, window=13):
    actual = sorted(findings.collect())
    expanded = [
        (*row[:3], [p for span in row.spans for p in range(*span)], *row[4:])
        for row in actual
    ]
    assert expanded == list(brute_force_contamination(rows, items, window))
    assert all(
        span.end < next_span.start
        for row in actual
        for span, next_span in zip(row.spans, row.spans[1:])
    )


@settings(deadline=None)
@given(st.lists(st.sampled_from([1, 2, 300]), max_size=150), st.data())
def test_fm_index_locates_all_occurrences(text, data):
    symbols = np.array([*text, 300, 0])
    pattern = data.draw(
        st.lists(st.sampled_from([1, 2, 3, 300, -1]), min_size=1, max_size=4)
    )
    assert build_suffix_array(symbols).tolist() == sorted(
        range(len(symbols)), key=lambda i: list(symbols[i:])
    )
    index = FmIndex.of(symbols)
    (first,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if list(symbols[i : i + len(pattern)]) == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_detects_injected_passages_at_five_percent_threshold_with_edge_cases(spark):
    item = generate_text(0, 40).split()
    items = [
        (9, " ".join(item)),
        (10, " ".join(item[5:25])),
        (10, "Two-Texts!"),
        (None, "one"),
    ]
    items += [(11, None), (12, "?!"), (13, "w59998 w59999"), (14, "é")]
    texts = [f"{generate_text(n, n)} {', '.join(item[:13])}" for n in (247, 248)]
    texts += [
        " ".join(item[:12]),
        " ".join(item[12:24]),
        " ".join(item * 2),
        generate_text(1, 500),
    ]
    rows = numbered(texts) + EDGE_CASE_DOCS
    findings = find_contamination(
        documents(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert_equals_brute_force(findings, rows, items)
    assert [
        row[0]
        for row in brute_force_contamination(numbered(texts), items, 13)
        if row[-1]
    ] == [0, 4]


@pytest.mark.parametrize("block_bytes", [50, 10_000])
def test_blockwise_search_of_saved_sharded_index_matches_brute_force(
    spark, tmp_path, monkeypatch, block_bytes
):
    monkeypatch.setattr("tallymill.llm.decontamination.BLOCK_BYTES", block_bytes)
    rng = random.Random(0)
    rows = numbered(
        " ".join(rng.choices("abC", k=rng.randrange(60))) for _ in range(50)
    )
    items = [
        (n % 7, " ".join(rng.choices("Abc", k=rng.randrange(3, 7)))) for n in range(10)
    ]
    index = write_table(
        build_index(documents(spark, rows), shard_bytes=300), str(tmp_path / "index")
    )
    findings = search_index(
        index, make_dataframe(spark, items, ITEMS_SCHEMA), ContaminationRule(window=4)
    )
    assert index.count() > 8
    assert_equals_brute_force(findings, rows, items, 4)


def test_indexes_each_document_once_for_multi_block_benchmark(spark, monkeypatch):
    n_indexed = spark.sparkContext.accumulator(0)
    original_shards = decontamination._shards

    def counting_shards(*args, **kwargs):
        for shard in original_shards(*args, **kwargs):
            n_indexed.add(len(shard["doc_ids"].flatten()))
            yield shard

    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 100)
    monkeypatch.setattr(decontamination, "_shards", counting_shards)
    items = [(n, generate_text(n, 20)) for n in range(4)]
    rows = (
        numbered(f"{generate_text(n, 20)} {generate_text(n + 1, 20)}" for n in range(6))
        + EDGE_CASE_DOCS
    )
    findings = find_contamination(
        documents(spark, rows), make_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert_equals_brute_force(findings, rows, items)
    assert n_indexed.value == len(deduplicate_texts_by_id(rows))


def test_remove_spans_preserves_surrounding_text(spark):
    docs = documents(
        spark, numbered([None, "Été: (TO be,\nor not)! So, to be or not", "to be"]), 1
    )
    joined = docs.join(
        find_contamination(
            docs, make_dataframe(spark, [(1, "to be or not")], ITEMS_SCHEMA)
        ),
        "doc_id",
    )
    assert_rows(
        joined.select(remove_spans(joined.text, joined.spans)),
        [("",), ("Été: ()! So, ",), ("to be",)],
    )


def test_empty_benchmark_produces_no_matches(spark):
    findings = find_contamination(
        documents(spark, numbered(["a b"])), make_dataframe(spark, [], ITEMS_SCHEMA)
    )
    assert_rows(findings, [(0, 2, 0, [], [], False)])
