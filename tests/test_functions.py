from functools import reduce
from operator import xor

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallymill.functions import addresses, binary, clock, fields, text
from tallymill.operators.terms import bigrams
from tests.support import make_dataframe

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)


def evaluate(spark, expression, values, schema="x string"):
    return [
        row[0]
        for row in make_dataframe(spark, values, schema).select(expression).collect()
    ]


@pytest.mark.parametrize(
    "line, plain, words, pairs, unbroken_pairs",
    [
        ('say "hi all"', 'say|"hi|all"', "say|hi|all", "say hi|hi all", "hi all"),
        ("a -- b", "a|--|b", "a|b", "a b", "a b"),
        ("don't stop", "don't|stop", "don|t|stop", "don t|t stop", "don t|t stop"),
        ("end. Next", "end.|Next", "end|next", "end next", "end next"),
        ("my_var x", "my_var|x", "my_var|x", "my var|var x", "my var|var x"),
        ("un été chaud", "un|été|chaud", "un|t|chaud", "un t|t chaud", "t chaud"),
        (" a b ", "|a|b", "a|b", "a b", "a b"),
        ("a\v(b", "a|(b", "a|b", "a b", "a b"),
        ("a\u00a0b", "a\u00a0b", "a|b", "a b", "a b"),
        ("one", "one", "one", "", ""),
        ("  ", "", "", "", ""),
    ],
)
def test_tokenizers(spark, line, plain, words, pairs, unbroken_pairs):
    df = make_dataframe(spark, [line], "line string")
    tokens_df = df.select(
        text.whitespace_tokens(df.line, True), text.word_tokens(df.line)
    )
    assert ["|".join(tokens) for tokens in tokens_df.first()] == [plain, words]
    for breaks, expected in ((False, pairs), (True, unbroken_pairs)):
        assert (
            "|".join(row.bigram for row in bigrams(df, breaks=breaks).collect())
            == expected
        )


def test_only_empty_and_indented_lines_have_an_empty_token(spark):
    tokens = text.whitespace_tokens(F.col("x"), keep_empty=True)
    assert evaluate(spark, tokens, ["", " ", "\ta", "a "]) == [
        [""],
        [],
        ["", "a"],
        ["a"],
    ]


@pytest.mark.parametrize(
    "address, protocol, expected",
    [
        ("1.2.3.4.80:", "tcp", ["1.2.3.4", "1.2.3.4", "1.2.3.4", "80"]),
        ("1.2.3.4.http:", "tcp", ["1.2.3.4", "1.2.3.4", "1.2.3.4.http", "http"]),
        ("1.2.3.4:", "ICMP", ["1.2.3", "1.2.3.4", "1.2.3", "4"]),
        ("fe80::1.546", "UDP,", ["fe80::1", "fe80::1", "fe801", "546"]),
        ("a.80::", "UDP", ["a", "a.80:", "a", "80:"]),
        ("gateway", "tcp", [None, None, "gateway", None]),
        ("a.80", None, ["a", None, "a", "80"]),
        (None, "tcp", [None, None, None, None]),
    ],
)
def test_host_and_port_extraction(spark, address, protocol, expected):
    x = F.col("x")
    results = F.array(
        addresses.host_by_last_dot(x),
        addresses.host_by_protocol(x, F.col("protocol")),
        addresses.host_by_suffix(x),
        addresses.extract_port(x),
    )
    schema = "x string, protocol string"
    assert evaluate(spark, results, [(address, protocol)], schema) == [expected]


@few_examples
@given(st.lists(st.times(), min_size=1, max_size=40))
def test_time_to_microseconds_round_trip(spark, times):
    time_strings = [time.isoformat("microseconds") for time in times] + [
        "23:59:59.999999"
    ]
    x = F.col("x")
    formatted = F.when(
        clock.is_time_of_day(x), clock.format_micros(clock.micros_since_midnight(x))
    )
    assert evaluate(spark, formatted, time_strings) == time_strings


def test_malformed_times_are_invalid(spark):
    malformed = [
        None,
        "24:00:00.000000",
        "00:00:60.000000",
        "00:00:00.00000",
        "00:00:00,000000",
    ]
    assert evaluate(spark, clock.is_time_of_day(F.col("x")), malformed) == [
        False
    ] * len(malformed)


@pytest.mark.parametrize(
    "data_type, expected",
    [
        (
            "int",
            {
                " +5 ": 5,
                "-007": -7,
                "2147483648": None,
                "1.0": None,
                "\t5": None,
                "": None,
            },
        ),
        ("bigint", {"2147483648": 2**31, "9223372036854775808": None, "1,234": None}),
        (
            "double",
            {
                "1.": 1.0,
                " .5e1": 5.0,
                "NaN": None,
                "1d": None,
                "1e999": None,
                ".": None,
            },
        ),
        ("float", {"0.25": 0.25, "1e39": None}),
    ],
)
def test_parse_as(spark, data_type, expected):
    parsed = evaluate(spark, fields.parse_as(F.col("x"), data_type), list(expected))
    assert parsed == list(expected.values())


def test_nulls_do_not_shift_rendered_fields(spark):
    line_formats = (fields.TAB_DELIMITED, fields.SPACE_DELIMITED, fields.TUPLE_FORMAT)
    lines = F.array(
        *(line_format.render(["a", "b", "c"]) for line_format in line_formats)
    )
    rendered = evaluate(spark, lines, [(None, "x,", 1)], "a string, b string, c int")
    assert rendered == [["\tx,\t1", " x, 1", "(,x,,1)"]]


@few_examples
@given(st.lists(st.none() | st.binary(max_size=50), min_size=1, max_size=40))
def test_xor_bytes_matches_python_reduce(spark, values):
    expected = [reduce(xor, memoryview(value or b"").cast("b"), 0) for value in values]
    assert evaluate(spark, binary.xor_bytes(F.col("x")), values, "x binary") == expected


def test_pair_xor_zero_pads_odd_length_input(spark):
    pairs = F.array(*(binary.pair_xor(F.col("x"), F.lit(n)) for n in range(3)))
    contents = [bytes.fromhex("FF0F01"), bytes.fromhex("8001")]
    assert evaluate(spark, pairs, contents, "x binary") == [[-16, 1, 0], [-127, 0, 0]]
