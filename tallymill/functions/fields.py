"""Parse text fields into typed values and format records as delimited lines."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts are more lenient: they accept tabs around a number, `NaN` and `1d`.
INTEGER = r"\A *[+-]?[0-9]+ *\z"
FLOAT_PATTERN = r"\A *[+-]?([0-9]++\.?[0-9]*+|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"
COUNT_PATTERN = r"\A *[0-9]{1,18} *\z"


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as a string, integer or floating-point type; null if malformed or out of range."""
    if data_type == "string":
        return text
    if data_type in ("float", "double"):
        number = text.try_cast(data_type)
        return F.when(
            text.rlike(FLOAT_PATTERN) & (F.abs(number) < float("inf")), number
        )
    return F.when(text.rlike(INTEGER), text.try_cast(data_type))


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse like `parse_as`, but fail the job if non-empty text is invalid for the type."""
    value = parse_as(text, data_type)
    parse_error = F.raise_error(F.concat(F.lit(f"not a valid {data_type}: "), text))
    return F.when(value.isNull() & (text != ""), parse_error).otherwise(value)


def parse_count(text: Column) -> Column:
    """Parse text as an unsigned integer of at most 18 digits; null if invalid."""
    return F.when(text.rlike(COUNT_PATTERN), text.try_cast("bigint"))


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format for records. Fields are not quoted or escaped."""

    separator: str
    opening: str = ""
    closing: str = ""

    def render(self, columns: Sequence[str]) -> Column:
        """Format the columns as one line. Nulls become empty fields to preserve field positions."""
        fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
        line = F.concat_ws(self.separator, *fields)
        if self.opening or self.closing:
            return F.concat(F.lit(self.opening), line, F.lit(self.closing))
        return line


TAB_DELIMITED = LineFormat("\t")
SPACE_DELIMITED = LineFormat(" ")
TUPLE_FORMAT = LineFormat(",", "(", ")")
