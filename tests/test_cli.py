import pytest

from tallymill import catalog
from tallymill.cli import main
from tallymill.session import settings
from tallymill.sources.datasets import CORPUS_LINES
from tests.support import assert_rows, read_text, write_text

pytestmark = pytest.mark.usefixtures("spark")


def test_job_applies_options_and_fails_if_output_exists(tmp_path, capsys):
    input_path = write_text(tmp_path / "text", ["a b a b c"])
    command = [
        "top_bigrams",
        input_path,
        f"{tmp_path}/counts",
        f"{tmp_path}/top",
        "--k=1",
        "--show=5",
    ]
    assert main(command) == 0
    assert read_text(tmp_path / "top") == ["a b\t2"]
    assert "a b" in capsys.readouterr().out
    assert main(command) == 1
    assert "output already exists" in capsys.readouterr().err


def test_job_accepts_multiple_inputs(tmp_path):
    input_paths = [write_text(tmp_path / name, ["a b"]) for name in ("one", "two")]
    assert main(["bigram_counts", *input_paths, f"{tmp_path}/out"]) == 0
    assert read_text(tmp_path / "out") == ["a b\t2"]


def test_job_accepts_flag_and_list_options(tmp_path):
    lines = [f"{letter * 15}\t{'v' * 40}" for letter in "AIZ"]
    input_path = write_text(tmp_path / "in", [*lines, "B" * 15])
    options = "--strict --drop-range I J --boundaries M".split()
    assert main(["sort_records", input_path, f"{tmp_path}/out", *options]) == 0
    assert read_text(tmp_path / "out" / "bucket=0") == [lines[0]]
    assert read_text(tmp_path / "out" / "bucket=1") == [lines[2]]


def test_job_fails_on_missing_input(tmp_path):
    assert main(["sort_records", f"{tmp_path}/missing", f"{tmp_path}/out"]) == 1


def test_imported_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    books = [[f"line {n} of book {book}" for n in range(200)] + [""] for book in (1, 2)]
    paths = [
        write_text(tmp_path / f"{index}.txt", lines)
        for index, lines in enumerate(books)
    ]
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": "1000",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, small_split_conf):
        assert main(["import", "corpus_lines", *paths, f"{tmp_path}/tables"]) == 0
    expected = [
        (b, n, line)
        for b, lines in enumerate(books, 1)
        for n, line in enumerate(lines, 1)
    ]
    assert_rows(CORPUS_LINES.load(spark, f"{tmp_path}/tables"), expected)


def test_imported_decisions_preserve_log_file_order(spark, tmp_path):
    write_text(tmp_path / "log" / "day1", ["7 Blocked", "8 Blocked"])
    write_text(tmp_path / "log" / "day2", ["7 Allowed"])
    assert (
        main(["import", "firewall_decisions", f"{tmp_path}/log", f"{tmp_path}/tables"])
        == 0
    )
    assert (
        main(
            ["query", "upsert_latest_verdicts", f"{tmp_path}/tables", f"{tmp_path}/out"]
        )
        == 0
    )
    expected = [("7", "Allowed", 3, 2), ("8", "Blocked", 2, 1)]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_query_result_is_written_as_parquet(spark, tmp_path, data_dir):
    assert main(["query", "top_land_area", data_dir, f"{tmp_path}/out"]) == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 10


@pytest.mark.parametrize(
    "command", ["", "word_count in", "word_count in out more", "query x a b"]
)
def test_invalid_arguments_exit_with_status_two(command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())


@pytest.mark.parametrize("name", [*catalog.jobs(), "import", "query"])
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert f"tallymill {name}" in capsys.readouterr().out
