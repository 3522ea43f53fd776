"""CLI with one subcommand per job, plus `import` and `query` for a table directory."""

import argparse
import inspect
import sys
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymill import catalog
from tallymill.plans.importing import read_text_as_table
from tallymill.plans.records.verification import VerificationError
from tallymill.session import build_session
from tallymill.sources.datasets import TEXT_DATASETS
from tallymill.sources.files import validate_output_paths
from tallymill.sources.sinks import write_table
from tallymill.sources.workspace import scratch_scope

_DATASETS_BY_NAME = {dataset.name: dataset for dataset in TEXT_DATASETS}


def _import_table(
    spark: SparkSession, table: str, text_paths: list[str], data_dir: str
) -> DataFrame:
    dataset = _DATASETS_BY_NAME[table]
    validate_output_paths(spark, dataset.path(data_dir))
    return write_table(
        read_text_as_table(spark, dataset, text_paths), dataset.path(data_dir)
    )


def _run_query(
    spark: SparkSession, name: str, data_dir: str, output_dir: str
) -> DataFrame:
    validate_output_paths(spark, output_dir)
    return write_table(catalog.queries()[name](spark, data_dir), output_dir)


def _add_command(
    subparsers: argparse.Action,
    name: str,
    handler: Callable[..., DataFrame],
    description: str,
) -> argparse.ArgumentParser:
    subparser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparser.add_argument(
        "--show", type=int, metavar="N", help="print N rows of the result"
    )
    subparser.set_defaults(run=handler)
    return subparser


def _add_parameters(
    subparser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add an argument for each job parameter after the session; keyword-only ones become options."""
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        is_list = parameter.annotation in (list[str], Sequence[str])
        kwargs = {"nargs": "+"} if is_list else {"type": parameter.annotation}
        if parameter.kind != parameter.KEYWORD_ONLY:
            subparser.add_argument(name, **kwargs)
        elif parameter.annotation is bool:
            subparser.add_argument(option, action="store_true")
        else:
            default = parameter.default
            subparser.add_argument(
                option, default=default, help=f"default: {default!r}", **kwargs
            )


def _add_jobs(
    parser: argparse.ArgumentParser, jobs: Mapping[str, Callable[..., DataFrame]]
) -> argparse.Action:
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, job in jobs.items():
        _add_parameters(_add_command(subparsers, name, job, inspect.getdoc(job)), job)
    return subparsers


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tallymill")
    subparsers = _add_jobs(parser, catalog.jobs())

    description = (
        "Store text files in a folder of tables, with their files and lines numbered."
    )
    subparser = _add_command(subparsers, "import", _import_table, description)
    subparser.add_argument("table", choices=_DATASETS_BY_NAME)
    subparser.add_argument("text_paths", nargs="+")
    subparser.add_argument("data_dir")

    queries = catalog.queries()
    query_help = "\n".join(
        f"  {name}: {inspect.getdoc(query)}" for name, query in queries.items()
    )
    description = f"Compute a named result from a folder of tables and write it as a table.\n\n{query_help}"
    subparser = _add_command(subparsers, "query", _run_query, description)
    subparser.add_argument("name", choices=queries, metavar="name")
    subparser.add_argument("data_dir")
    subparser.add_argument("output_dir")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 0 on success, 1 on failure and 2 for invalid arguments."""
    return _run(build_parser(), argv)


def run_jobs(module: ModuleType, argv: Sequence[str] | None = None) -> int:
    """Run a command like `main`, using the jobs of a module that is not in the catalog."""
    parser = argparse.ArgumentParser(
        prog=module.__package__, description=module.__doc__
    )
    _add_jobs(parser, catalog.get_public_functions(module))
    return _run(parser, argv)


def _run(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    args = vars(parser.parse_args(argv))
    handler = args.pop("run")
    n_rows_to_show = args.pop("show")
    spark = build_session()
    try:
        with scratch_scope(spark):
            result = handler(spark, **args)
            if n_rows_to_show:
                result.show(n_rows_to_show, truncate=False)
    except (AnalysisException, OSError, ValueError, VerificationError) as error:
        print(f"tallymill: {error}", file=sys.stderr)
        return 1
    return 0
