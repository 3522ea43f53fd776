import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallymill.llm.sharding import compute_inflow_limits, shard_documents, write_shards
from tests.llm.corpora import EDGE_CASE_DOCS, documents, numbered, generate_text
from tests.support import make_dataframe, read_parquet_in_order, collect_sorted_rows

SHORT_EDGE_CASE_DOCS = EDGE_CASE_DOCS[:-2]


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_colocates_duplicate_texts_and_balances_shard_bytes(spark, tmp_path):
    texts = [generate_text(seed, 5 + seed % 40) for seed in range(300)]
    rows = numbered(texts + texts[:30] + texts[:10] * 3) + SHORT_EDGE_CASE_DOCS
    docs_df = documents(spark, rows)
    assignments_df = shard_documents(docs_df, 4)
    assignments = assignments_df.collect()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, _ in rows]
    assert Counter(row[:3] for row in assignments) == Counter(
        (i, len(b) + 1, zlib.crc32(b)) for i, b in encoded
    )
    assert len({(row.text_crc32, row.shard) for row in assignments}) == len(
        {text for _, text in encoded}
    )

    shards = group_by_shard(assignments)
    shard_bytes = np.array(
        [sum(row.size for row in shards[shard]) for shard in range(4)]
    )
    assert np.abs(shard_bytes - shard_bytes.mean()).max() <= np.mean(
        [row.size for row in assignments]
    )
    assert collect_sorted_rows(
        shard_documents(documents(spark, rows[::-1], 5), 4)
    ) == collect_sorted_rows(assignments_df)

    write_shards(docs_df, assignments_df, str(tmp_path / "shards"))
    written = [
        (slot, i, zlib.crc32(text.encode()))
        for slot, i, text, _ in read_parquet_in_order(tmp_path)
    ]
    assert written == [
        (row.slot, row.doc_id, row.text_crc32)
        for shard in shards.values()
        for row in shard
    ]


def test_splits_skewed_group_to_balance_row_counts(spark, salting):
    rows = (
        numbered(
            ["the same text"] * 100 + [generate_text(seed, 9) for seed in range(195)]
        )
        + EDGE_CASE_DOCS
    )
    shards = group_by_shard(
        shard_documents(documents(spark, rows), 16, law="rows").collect()
    )
    assert sorted(map(len, shards.values())) == [19] * 13 + [20] * 3


def test_label_propagation_reduces_edge_cut_when_all_documents_have_links(spark):
    rng = random.Random(0)
    links = [
        (src, src // 10 * 10 + rng.randrange(10))
        for src in range(400)
        for _ in range(5)
    ]
    links = [(src, dst) for src, dst in links if src != dst]
    links += [(n, 399 - n) for n in range(0, 200, 9)]
    docs_df = documents(spark, numbered(map(str, range(400))))
    assignments_df = shard_documents(
        docs_df, 4, law="rows", links=make_dataframe(spark, links, "a bigint, b bigint")
    )
    shard_by_doc = dict(assignments_df.select("doc_id", "shard").collect())
    assert set(Counter(shard_by_doc.values()).values()) == {100}
    assert np.mean([shard_by_doc[src] != shard_by_doc[dst] for src, dst in links]) < 0.2


def test_full_shard_inflow_is_limited_to_outflow():
    cyclic_flows = np.array([[0, 10, 0], [0, 0, 4], [7, 0, 0]], float)
    assert compute_inflow_limits(cyclic_flows, np.zeros(3)) == pytest.approx([4, 4, 4])
    assert compute_inflow_limits(cyclic_flows, np.array([0, 2, 0])) == pytest.approx(
        [6, 6, 4]
    )
