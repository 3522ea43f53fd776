"""Text line parsers. Each accepts a batch or streaming DataFrame with a `line` column."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.fields import parse_as, parse_strictly
from tallymill.functions.text import whitespace_tokens

_REGEX_METACHARACTERS = r".$|()[]{}^?*+\\"


def _with_fields(lines_df: DataFrame, fields: Column) -> DataFrame:
    # explode() blocks predicate pushdown, so each line is split once. A plain projection would be
    # inlined into every pushed-down filter, repeating the split for each field it references.
    return lines_df.withColumn("fields", F.explode(F.array(fields)))


def split_fields(lines_df: DataFrame, separator: str, n_fields: int) -> DataFrame:
    """Add a `fields` array with the first `n_fields` fields, followed by any unsplit remainder.

    Quoting is not supported, so separators inside quotes also split the line.
    """
    pattern = "".join(f"\\{c}" if c in _REGEX_METACHARACTERS else c for c in separator)
    return _with_fields(lines_df, F.split("line", pattern, n_fields + 1))


def field(index: int, data_type: str = "string") -> Column:
    """Parse `fields[index]` (zero-based) as `data_type`, returning null if missing or malformed."""
    return parse_as(F.get("fields", index), data_type)


def parse_delimited(
    lines_df: DataFrame,
    schema: Mapping[str, str],
    separator: str = "\t",
    header: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Replace `line` with the typed columns defined by `schema`, dropping extra trailing fields.

    Empty and missing fields become null. Malformed fields also become null, or fail the job if
    `strict` is set. Lines whose first field equals `header` are skipped.
    """
    parse = parse_strictly if strict else parse_as
    columns = [F.col(name) for name in lines_df.columns if name != "line"]
    for index, (name, data_type) in enumerate(schema.items()):
        text = field(index)
        value = (
            F.when(text != "", text)
            if data_type == "string"
            else parse(text, data_type)
        )
        columns.append(value.alias(name))
    split_df = split_fields(lines_df, separator, len(schema))
    return (split_df if header is None else split_df.filter(field(0) != header)).select(
        *columns
    )


def parse_key_value(
    lines_df: DataFrame, separator: str = "\t", keep: Sequence[str] = ()
) -> DataFrame:
    """Split each line on the first separator into `rec_key` and `rec_value`.

    Lines without a separator get an empty value.
    """
    return split_fields(lines_df, separator, 1).select(
        field(0).alias("rec_key"),
        F.coalesce(field(1), F.lit("")).alias("rec_value"),
        *keep,
    )


def parse_edges(lines_df: DataFrame) -> DataFrame:
    """Parse the first two whitespace-separated tokens as `src` and `dst`. Skip shorter lines."""
    return (
        _with_fields(lines_df, whitespace_tokens(F.col("line")))
        .filter(F.size("fields") >= 2)
        .select(field(0).alias("src"), field(1).alias("dst"))
    )
