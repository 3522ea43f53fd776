import numpy as np
import pytest

from tallymill.plans.repositories import jobs
from tests.support import assert_rows, read_text, collect_sorted_rows, write_text


def repo(name, language, stars, activity=(1, 1, 1, 1)):
    return ",".join(map(str, [name, language, *activity, *[""] * 6, stars]))


def test_language_summary_lines(spark, tmp_path):
    repo_rows = [
        ("o/b", "Java", 5),
        ("o/a", "Java", 5),
        ("o/c", "Java", 1),
        ("o/d", "Go", 0),
    ]
    lines = [repo(*row) for row in repo_rows] + [repo("o/e", "C", "None")]
    jobs.language_summary(spark, write_text(tmp_path / "in", lines), f"{tmp_path}/out")
    assert read_text(tmp_path / "out") == ["Java 3 o/a 5", "C 1 o/e ", "Go 1 o/d 0"]


def test_malformed_lines_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    invalid_lines = {"short": "o/b,Go", "bad_stars": repo("o/c", "Go", "3.2k")}
    path = write_text(
        tmp_path / "in", [repo("o/a", "Go", " -1"), *invalid_lines.values()]
    )
    output_paths = f"{tmp_path}/table", f"{tmp_path}/bad"
    with pytest.raises(ValueError, match="malformed repository line"):
        jobs.load_repos(spark, path, *output_paths, strict=True)
    jobs.load_repos(spark, path, *output_paths)
    assert_rows(spark.read.parquet(output_paths[0]), [("o/a", "Go", -1)])
    for status, line in invalid_lines.items():
        assert read_text(tmp_path / "bad" / f"status={status}") == [line]


def test_star_model_matches_least_squares_and_scores_new_rows(spark, tmp_path):
    counts = np.random.default_rng(0).integers(0, 10 ** np.arange(1, 6), (60, 5))
    design_matrix = np.column_stack([np.ones(len(counts)), np.log1p(counts[:, :4])])
    predictions = np.exp(
        design_matrix @ np.linalg.lstsq(design_matrix[10:], np.log1p(counts[10:, 4]))[0]
    )
    stars = [None] * 10 + counts[10:, 4].tolist()
    lines = [
        repo(n, "Go", -1 if stars[n] is None else stars[n], counts[n, :4])
        for n in range(60)
    ]
    expected = [(str(n), stars[n], float(predictions[n])) for n in range(60)]

    invalid_lines = [
        "",
        repo("x", "Go", 5, (1, "+1", 1, 1)),
        repo("y", "Go", 5, (1, 1, 1, "1" * 19)),
    ]
    path = write_text(tmp_path / "in", lines + invalid_lines)
    model_path = f"{tmp_path}/model.json"
    assert_rows(jobs.fit_star_model(spark, path, model_path), expected)
    scoring_path = write_text(tmp_path / "new", lines[:3])
    assert_rows(
        jobs.predict_stars(spark, model_path, scoring_path, f"{tmp_path}/out"),
        expected[:3],
    )


@pytest.mark.parametrize(
    "activities",
    [
        [(n, n * n, n % 3, n % 2) for n in range(4)],
        [(n, n * n, n % 3, 7) for n in range(30)],
        [(n, (n + 1) ** 2 - 1, n % 3, n % 2) for n in range(30)],
    ],
    ids=["too few rows", "a constant count", "dependent counts"],
)
def test_rank_deficient_fit_returns_null_predictions(spark, tmp_path, activities):
    lines = [repo(n, "Go", n, activity) for n, activity in enumerate(activities)]
    path = write_text(tmp_path / "in", lines)
    result_df = jobs.fit_star_model(spark, path, f"{tmp_path}/model.json")
    assert [row[2] for row in collect_sorted_rows(result_df)] == [None] * len(lines)
