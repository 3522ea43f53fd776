from collections import Counter, defaultdict

import pytest

from tallymill.llm.mixing import (
    cyclic_weights,
    golden_stride,
    mix_sources,
    named_weights,
)
from tests.llm.corpora import EDGE_CASE_DOCS, deduplicate_texts_by_id, documents, split
from tests.support import collect_sorted_rows

# 6,000 words total. In code point order, the source weights are 5, 2, 1 and 5. "B" is capped at 300,
# which pushes the null source past its cap of 3,300; the other two share the remaining 2,400.
SOURCE_SIZES = {"B": 100, "a": 3600, "é": 1200, None: 1100}
TARGETS = {"B": 300, "a": 1600, "é": 800, None: 3300}
SOURCE_DOC_LENGTHS = [
    (source, n)
    for source, size in SOURCE_SIZES.items()
    for n in [0, 3, 27, 70] * (size // 100)
]
ROWS = [
    (doc_id, "word\t" * n_words, source)
    for doc_id, (source, n_words) in enumerate(SOURCE_DOC_LENGTHS)
]
BLOCK_WORDS = 16


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, ROWS), cyclic_weights([5, 2, 1]), block_words=BLOCK_WORDS
    )


def test_source_totals_match_capped_and_redistributed_targets(mix):
    rows = mix.documents.collect()
    sampled_words = Counter()
    for row in rows:
        assert (row.source, row.size) == SOURCE_DOC_LENGTHS[row.doc_id]
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            pytest.approx(TARGETS[row.source]),
        )
        n_epochs = TARGETS[row.source] / row.source_size
        assert int(n_epochs) * row.size <= row.taken <= -int(-n_epochs // 1) * row.size
        sampled_words[row.source] += row.taken
    assert sampled_words == TARGETS and len(rows) == len(ROWS)


def test_slots_hold_equal_blocks_and_every_prefix_preserves_source_proportions(mix):
    slots, word_counts = defaultdict(list), Counter()
    for slot, offset, doc_id, epoch, first_word, n_words in collect_sorted_rows(
        mix.pieces
    ):
        assert (
            offset == len(slots[slot])
            and first_word + n_words <= SOURCE_DOC_LENGTHS[doc_id][1]
        )
        slots[slot] += [SOURCE_DOC_LENGTHS[doc_id][0]] * n_words
        word_counts.update(
            (doc_id, epoch, position)
            for position in range(first_word, first_word + n_words)
        )
    assert list(slots) == list(range(len(slots))) and set(word_counts.values()) == {1}
    assert all(len(set(block)) == 1 for block in slots.values())
    assert sum(len(block) != BLOCK_WORDS for block in slots.values()) <= len(TARGETS)
    slot_sources = [block[0] for block in slots.values()]
    for source in TARGETS:
        proportion = slot_sources.count(source) / len(slot_sources)
        assert all(
            abs(slot_sources[:n].count(source) - proportion * n) < 3
            for n in range(len(slot_sources))
        )


def test_mix_is_deterministic_across_partitionings(spark, mix, salting):
    docs = documents(spark, ROWS[::-1], 5)
    rerun = mix_sources(docs, cyclic_weights([5, 2, 1]), block_words=BLOCK_WORDS)
    assert collect_sorted_rows(rerun.pieces) == collect_sorted_rows(mix.pieces)


def test_mix_handles_edge_case_rows_and_unreachable_word_budget(spark):
    mixed = mix_sources(
        documents(spark, EDGE_CASE_DOCS), named_weights({"books": 1, None: 2})
    )
    rows = mixed.documents.collect()
    assert {row.doc_id: row.size for row in rows} == {
        i: len(split(t)) for i, t in deduplicate_texts_by_id(EDGE_CASE_DOCS).items()
    }
    assert all(
        row.taken == (0 if row.source == "web" else 3 * row.size) for row in rows
    )


def test_golden_stride_visits_every_slot():
    for n_slots in range(1, 200):
        stride = golden_stride(n_slots)
        assert {slot * stride % n_slots for slot in range(n_slots)} == set(
            range(n_slots)
        )
