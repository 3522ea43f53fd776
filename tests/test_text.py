import json
import random
from collections import defaultdict

import pytest

from tallymill.operators.aggregates import count_by
from tallymill.plans.text import jobs, languages, sql, topics
from tallymill.session import settings
from tallymill.sources.datasets import CORPUS_LINES, DOCUMENTS
from tests.support import (
    NO_BROADCAST,
    assert_matches_sql,
    assert_rows,
    make_dataframe,
    read_text,
    collect_sorted_rows,
    write_parquet,
    write_text,
)

SUBJECTS = ["sea", "sky", "oak"]


@pytest.fixture(scope="module")
def subject_books(spark, tmp_path_factory):
    """Write a corpus where each book mixes stop words with one subject's terms, such as `sea4`."""
    rng = random.Random(0)
    rows = []
    for book in range(30):
        words = [f"{SUBJECTS[book % 3]}{n}" for n in range(12)] + ["the", "and"] * 4
        rows += [(book, line, " ".join(rng.choices(words, k=10))) for line in range(20)]
    path = tmp_path_factory.mktemp("books") / "corpus.parquet"
    return write_parquet(
        path, [*rows, (99, 0, "..."), (99, 1, "")], CORPUS_LINES.schema
    )


@pytest.mark.usefixtures("many_part_files")
def test_word_counts_are_globally_sorted_by_count_desc_then_word(spark, tmp_path):
    counts = {f"w{n}": 1 + n % 7 for n in range(300)} | {"End": 2, "end.": 2}
    lines = ["", *(f" {word}" for word, n in counts.items() for _ in range(n))]
    jobs.word_count(spark, write_text(tmp_path / "text", lines), f"{tmp_path}/out")
    ranked_words = sorted(counts, key=lambda word: (-counts[word], word))
    assert len(list(tmp_path.glob("out/part-*"))) > 1
    assert read_text(tmp_path / "out") == [
        f"({counts[word]},{word})" for word in ranked_words
    ]


def test_keep_empty_counts_empty_tokens(spark, tmp_path):
    text_path = write_text(tmp_path / "text", ["", " a", "  ", "a "])
    jobs.word_count(spark, text_path, f"{tmp_path}/out", keep_empty=True)
    assert read_text(tmp_path / "out") == ["(2,)", "(2,a)"]


def test_bigram_counts_aggregate_across_inputs(spark, tmp_path):
    file_path = write_text(tmp_path / "one", ["say (Hello world)"])
    write_text(tmp_path / "folder" / "two", ["hello -- WORLD. Bye", "now"])
    jobs.bigram_counts(spark, [file_path, f"{tmp_path}/folder"], f"{tmp_path}/out")
    assert sorted(read_text(tmp_path / "out")) == ["hello world\t2", "world bye\t1"]


def test_rank_bigrams_reads_only_saved_counts(spark, tmp_path):
    text_path = write_text(tmp_path / "text", ["x y"] * 10 + ["b c"] * 9 + ["a b"] * 9)
    jobs.top_bigrams(spark, text_path, f"{tmp_path}/counts", f"{tmp_path}/top")
    assert read_text(tmp_path / "top") == ["x y\t10", "a b\t9", "b c\t9"]
    write_text(text_path, [])
    jobs.rank_bigrams(spark, f"{tmp_path}/counts", f"{tmp_path}/again", k=2)
    assert read_text(tmp_path / "again") == ["x y\t10", "a b\t9"]


def test_merge_bigram_counts_skips_processed_batches(spark, tmp_path):
    first_path = write_parquet(
        tmp_path / "1.parquet", [(1, 1, "a b a b")], CORPUS_LINES.schema
    )
    second_path = write_parquet(
        tmp_path / "2.parquet", [(2, 1, "a b c")], CORPUS_LINES.schema
    )
    jobs.merge_bigram_counts(spark, [first_path], f"{tmp_path}/table")
    write_text(first_path, ["no longer a table"])
    merged_df = jobs.merge_bigram_counts(
        spark, [second_path, first_path, second_path], f"{tmp_path}/table"
    )
    assert_rows(merged_df, [("a b", 3, 2), ("b a", 1, 1), ("b c", 1, 1)])


def test_search_reads_only_saved_index(spark, tmp_path):
    rows = [(1, 7, "Cat cat dog"), (1, 2, "cat"), (1, 70_000, "cat"), (2, 1, "dog")]
    corpus_path = write_parquet(tmp_path / "corpus.parquet", rows, CORPUS_LINES.schema)
    jobs.word_index(spark, corpus_path, f"{tmp_path}/index")
    write_text(corpus_path, ["no longer a table"])
    matches_df = jobs.search_index(
        spark, f"{tmp_path}/index", ["CAT", "bird"], f"{tmp_path}/found"
    )
    assert_rows(matches_df, [("cat", 1, 0, 3, [2, 7]), ("cat", 1, 1, 1, [70_000])])


def test_saved_model_suggests_next_words_for_new_lines(spark, tmp_path):
    text_path = write_text(tmp_path / "text", ["a b", "a b", "a d", "a c"])
    jobs.next_word_model(spark, text_path, f"{tmp_path}/model", k=2)
    prompts_path = write_text(tmp_path / "new", ["Take A!", "unknown", ""])
    expected = [
        ("Take A!", "a", 1, "b", 0.5),
        ("Take A!", "a", 2, "c", 0.25),
        ("unknown", "unknown", None, None, None),
        ("", None, None, None, None),
    ]
    suggestions_df = jobs.suggest_next_words(
        spark, f"{tmp_path}/model", prompts_path, f"{tmp_path}/out"
    )
    assert_rows(suggestions_df, expected)


def test_top_bigrams_per_language_prunes_rare_bigrams_before_counting(
    spark, monkeypatch
):
    group_counts = []

    def count_by_spy(df, *keys):
        group_counts.append((counts_df := count_by(df, *keys)).count())
        return counts_df

    monkeypatch.setattr(languages, "count_by", count_by_spy)
    rare_bigram_lines = [
        " ".join(f"w{line}x{n}" for n in range(1001)) for line in range(100)
    ]
    rows = [(f"{line}\nof the\nin the\nof the", "en") for line in rare_bigram_lines]
    rows.append((rare_bigram_lines[0], "only ties"))
    top_df = languages.get_top_bigrams_per_language(
        make_dataframe(spark, rows, DOCUMENTS.schema), k=2
    )
    ties = [("only ties", 1, "w0x0 w0x1", 1), ("only ties", 2, "w0x1 w0x2", 1)]
    assert_rows(top_df, [("en", 1, "of the", 200), ("en", 2, "in the", 100), *ties])
    assert sum(group_counts) < 25_000


@pytest.mark.parametrize(
    "n_buckets, options",
    [(1, {}), (150, {}), (1 << 20, {}), (150, NO_BROADCAST)],
)
def test_top_bigrams_per_language_are_exact_despite_bucket_collisions(
    spark, tmp_path, monkeypatch, n_buckets, options
):
    monkeypatch.setattr(languages, "N_BUCKETS", n_buckets)
    rng = random.Random(0)
    words = [f"w{n}" for n in range(500)]
    skewed_text = " ".join(
        rng.choices(words, [1 / rank**2 for rank in range(1, 501)], k=5000)
    )
    uniform_text = " ".join(rng.choices(words[:50], k=5000))
    tied_text = " ".join(words)
    rows = [
        (skewed_text, "en"),
        (skewed_text, "en"),
        (uniform_text, "EN"),
        (tied_text, None),
        ("a b\rb a\na b", ""),
    ]
    rows += [(None, "en"), (None, None), ("", "empty"), ("word", "one word")]
    write_parquet(DOCUMENTS.path(tmp_path), rows, DOCUMENTS.schema)
    with settings(spark, options):
        top_df = languages.get_top_bigrams_per_language(DOCUMENTS.load(spark, tmp_path))
        assert_matches_sql(top_df, tmp_path, sql.TOP_BIGRAMS_BY_LANG)


def test_vocabulary_estimates_are_within_five_percent(spark):
    rng = random.Random(0)
    lines = [[f"w{rng.randrange(20_000)}" for _ in range(50)] for _ in range(1000)]
    text = "\r\n".join(" ".join(line) for line in lines)
    rows = [(text, "en"), ("A b\ra B", None), (None, "silent"), ("...", "wordless")]
    *small_estimates, large_estimate = sorted(
        collect_sorted_rows(
            languages.estimate_vocabulary(make_dataframe(spark, rows, DOCUMENTS.schema))
        ),
        key=lambda row: row[1],
    )
    assert small_estimates == [
        ("silent", 0, 0, 0),
        ("wordless", 0, 0, 0),
        (None, 4, 2, 1),
    ]
    n_words = len({word for line in lines for word in line})
    n_bigrams = len({pair for line in lines for pair in zip(line, line[1:])})
    assert large_estimate[:2] == ("en", 50_000)
    assert large_estimate[2:] == pytest.approx((n_words, n_bigrams), rel=0.05)


def test_word_nearest_neighbors_share_subject(spark, tmp_path, subject_books):
    neighbor_subjects = defaultdict(list)
    neighbors_df = jobs.word_vectors(spark, subject_books, f"{tmp_path}/model")
    for word, _, neighbor, _ in collect_sorted_rows(neighbors_df):
        neighbor_subjects[word].append(neighbor[:3])
    for subject in SUBJECTS:
        assert [neighbor_subjects[f"{subject}{n}"] for n in range(12)] == [
            [subject] * 5
        ] * 12
    for _, vector in collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/model/vectors")
    ):
        assert sum(value * value for value in vector) == pytest.approx(1, abs=1e-5)


def test_dominant_topic_matches_book_subject(spark, tmp_path, subject_books):
    mixtures = defaultdict(list)
    mixtures_df = jobs.book_topics(spark, subject_books, f"{tmp_path}/model")
    for book, _, share, words in collect_sorted_rows(mixtures_df):
        mixtures[book].append((share, words))
    assert [share for share, _ in mixtures.pop(99)] == [1 / 8] * 8
    assert len(mixtures) == 30
    for book, mixture in mixtures.items():
        assert sum(share for share, _ in mixture) == pytest.approx(1)
        assert {word[:3] for word in max(mixture)[1]} == {SUBJECTS[book % 3]}


def test_single_occurrence_words_have_nearest_neighbors(spark, tmp_path):
    lines = [f"the rare{n} and" for n in range(100)] + ["echo echo", "lonely"]
    neighbors_df = jobs.word_vectors(
        spark, write_text(tmp_path / "text", lines), f"{tmp_path}/model"
    )
    expected = set(" ".join(lines).split()) - {"lonely"}
    assert_rows(neighbors_df.groupBy("word").count(), [(word, 5) for word in expected])
    assert (
        json.loads((tmp_path / "model" / "recall.json").read_text())["measured"] >= 0.95
    )


def test_topic_model_separates_subjects_with_large_vocabularies(spark, tmp_path):
    rng = random.Random(0)
    subjects = [*SUBJECTS, "ore"]
    vocabularies = [[f"{subject}{n}" for n in range(900)] for subject in subjects]
    lengths = [6000, 6000, 6000, 1500]
    rows = [
        (n, 0, " ".join(rng.choices(vocabularies[n % 4], k=lengths[n % 4])))
        for n in range(24)
    ]
    corpus_path = write_parquet(tmp_path / "corpus.parquet", rows, CORPUS_LINES.schema)
    mixtures_df = jobs.book_topics(
        spark, corpus_path, f"{tmp_path}/model", n_topics=4
    ).filter("share > 0.9")
    actual = [
        (book, {word[:3] for word in words})
        for book, _, _, words in collect_sorted_rows(mixtures_df)
    ]
    assert actual == [(book, {subjects[book % 4]}) for book in range(24)]


def test_topic_training_iteration_does_not_shuffle_word_counts(spark, shuffles):
    line = " ".join(f"w{n}" for n in range(200))
    lines_df = make_dataframe(
        spark, [(book, 0, line) for book in range(200)], CORPUS_LINES.schema
    )
    topics.fit_topics(lines_df, n_topics=2, n_steps=1)
    assert 0 < sum(shuffles.written[-1]) < 200 * 200 / 10


def test_topics_are_independent_of_tile_size(spark, monkeypatch):
    rng = random.Random(0)
    rows = [
        (n, 0, " ".join(f"w{n + rng.randrange(12)}" for _ in range(90)))
        for n in range(6)
    ]
    lines_df = make_dataframe(spark, rows, CORPUS_LINES.schema)
    expected = collect_sorted_rows(
        topics.fit_topics(lines_df, n_topics=2, n_steps=2)[1]
    )
    monkeypatch.setattr(topics, "COUNTS_PER_TILE", 15)
    assert_rows(topics.fit_topics(lines_df, n_topics=2, n_steps=2)[1], expected)
