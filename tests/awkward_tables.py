"""Small synthetic test tables with deliberately malformed rows.

Values are sampled from low-cardinality sets to produce ties, duplicates and boundary cases.
"""

import random

from tallymill.sources import datasets
from tests.support import write_parquet

WORDS = [
    *"a b c the The end. (open 'quoted' snake_case -- x1 42 été naïve 漢字 😀 _ ...x a.b".split(),
    "no\u00a0break",
    "form\ffeed",
    "vertical\v(tab",
    "next\u0085line",
    "\u212aelvin",
]
HOSTS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.1.1",
    "010.0.0.1",
    "1000.0.0.1",
    "fe80::1",
    "gateway",
    "é.x",
]
EDGE_CASE_ADDRESSES = [
    None,
    "nodot",
    "nodot:",
    ".80",
    "host.",
    ":",
    "a.b.80::",
    "a.80:\u2028",
    "a.٣",
]
EDGE_CASE_TIMES = [
    None,
    "24:00:00.000000",
    "1:00:00.000000",
    "10:60:00.000000",
    "10:00:00.000000\u0085",
]
PROTOCOLS = ["tcp"] * 12 + ["UDP,", "UDP", "ICMP", "TCP", None]
DETAILS = ["0", "1460", "007", "999999999", "1000000000", "-1", "length", None]
IDS = [*map(str, range(60)), "007", "x9", "99999999999999999999", None]
VERDICTS = ["Blocked"] * 4 + ["Allowed"] * 6 + ["blocked", "Blocked\t", None]
INTEGERS = [
    "0",
    "7",
    " 7 ",
    "+7",
    "-7",
    "007",
    "3000000000",
    "9223372036854775808",
    "7\u00a0",
]
NON_INTEGERS = [
    "",
    " ",
    "N/A",
    "3.2k",
    "1.5",
    "1.",
    ".5",
    "1e3",
    "1e999",
    "NaN",
    "1d",
    "0x10",
    "٣",
]
VERTICES = [
    "1",
    "2",
    "3",
    "9",
    "10",
    "07",
    "7",
    "a,b",
    "é",
    "\uffff",
    "😀",
    "x",
    "y",
    "z",
]
FILES = ["a.bin", "A.bin", "with space/é.bin", "c.bin"]


def _generate_time(rng):
    """Generate a time on a coarse grid, or a microsecond off, so gaps hit thresholds exactly."""
    if rng.random() < 0.05:
        return rng.choice(EDGE_CASE_TIMES)
    minutes = rng.choice([0, 1, 2, 5, 6, 10, 29, 30, 31, 60, 61, 66, 1434, 1439])
    return f"{minutes // 60:02}:{minutes % 60:02}:{rng.choice([0, 0, 59]):02}.{rng.randrange(2):06}"


def _generate_address(rng, hosts, suffix):
    if rng.random() < 0.08:
        return rng.choice(EDGE_CASE_ADDRESSES)
    return f"{rng.choice(hosts)}.{rng.choice(['80', '80', 'http'])}{suffix}"


def _generate_traffic_fields(rng):
    src = _generate_address(rng, HOSTS, "")
    dst = _generate_address(rng, HOSTS[:3], ":")
    return src, ">", dst, rng.choice(PROTOCOLS), rng.choice(DETAILS)


def _generate_packets(rng):
    packet_types = ["IP", "IP6", "ARP,", None]
    lines = [
        (_generate_time(rng), rng.choice(packet_types), *_generate_traffic_fields(rng))
        for _ in range(700)
    ]
    for n in range(25):
        lines.append(
            ("01:00:30.000000", "IP", "scanner.1", ">", f"target.{n}:", "tcp", "0")
        )
        for src_host in ("s1", "s2", "s3")[: 1 + n // 4]:
            lines.append(
                (
                    _generate_time(rng),
                    "IP",
                    f"{src_host}.1",
                    ">",
                    f"swept{n}.22:",
                    "tcp",
                    "0",
                )
            )
    line_numbers = rng.sample(range(-40_000, 40_000), len(lines))
    rows = [
        (rng.choice([-1, 1]), line_no, *line, None)
        for line_no, line in zip(line_numbers, lines)
    ]
    null_time_capture_row = (2, 5, None, "IP", None, None, None, None, None, None)
    return [*rows, *rng.choices(rows, k=60), null_time_capture_row]


def _generate_text(rng):
    words = rng.choices(WORDS, k=rng.choice([0, 1, 1, 1, 2, 3, 12]))
    return rng.choice(["", "", " ", "\t"]) + rng.choice([" ", "  ", "\t"]).join(words)


def _generate_corpus(rng):
    block_boundaries = [0, 1 << 14, 1 << 16, 1 << 28, 1 << 40]
    line_numbers = [
        boundary + offset for boundary in block_boundaries for offset in range(-8, 8)
    ]
    rows = [
        (book_id, line_no, _generate_text(rng))
        for book_id in range(-1, 4)
        for line_no in line_numbers
    ]
    sparse_single_word_lines = [(5, n << 30, rng.choice("abc")) for n in range(12)]
    return [*rows, *sparse_single_word_lines, (9, 1, ""), (9, 2, " -- ")]


def _generate_documents(rng):
    line_endings = ["\n", "\r", "\r\n"]
    texts = [
        "".join(_generate_text(rng) + rng.choice(line_endings) for _ in range(9))
        for _ in range(20)
    ]
    rows = [(text, rng.choice(["en", "EN", None])) for text in texts]
    return [*rows, (None, "en"), (None, "silent"), ("...", "wordless")]


def _generate_records(rng):
    keys = [
        "",
        "A",
        "D",
        "D ",
        "I",
        "J",
        "bad",
        *(char * 15 for char in "0ADHIJz é\uffff😀"),
    ]
    values = ["v" * 40, "a;b\t" * 10, '"' * 40, "😀" * 40, "😀" * 20, "short", ""]
    lines = [f"{rng.choice(keys)}\t{rng.choice(values)}" for _ in range(200)]
    return [*lines, "", "k" * 15, "no tab"]


def _generate_tracts(rng):
    def generate_line():
        state = rng.choice(["AA", "aa", '"AA"', "", "USPS", *"BCDEFGHI"])
        geoid = rng.choice(["01001000001", "01002000001", "0100100000", ""])
        fields = [state, geoid, *rng.choices(INTEGERS * 3 + NON_INTEGERS, k=9)]
        return "\t".join(fields[: rng.choice([1, 4, 10, 10, 10, 11])])

    return [generate_line() for _ in range(200)] + ["", "ZZ\t02001000001\t5\t1\t0"]


def _generate_repos(rng):
    def generate_line():
        repo = rng.choice(
            ["o/a", "o/b", "p/a", "O/a", "q/a/b", "/a", "o/", "noslash", ""]
        )
        language = rng.choice(["Go", "go", "C", " C", "Objective C", ""])
        stars = rng.choice([*INTEGERS, *NON_INTEGERS, "-9223372036854775808"])
        fields = [
            repo,
            language,
            *(str(rng.randrange(50)) for _ in range(10)),
            stars,
            "a,b",
        ]
        return ",".join(fields[: rng.choice([1, 2, 12, 13, 13, 14])])

    return [generate_line() for _ in range(200)] + ["", "z/z,Starless"]


def _generate_citations(rng):
    def generate_line():
        tokens = rng.choices(VERTICES, k=rng.choice([0, 1, 2, 2, 2, 2, 3]))
        return rng.choice(["", " "]) + rng.choice([" ", "\t", "\v", " \f "]).join(
            tokens
        )

    return [generate_line() for _ in range(90)] + ["lonely lonely", "no\u00a0edge"]


def _generate_blocks(rng):
    rows = [
        ("empty.bin", 0, b""),
        ("far.bin", 5_000_000_000, b"\x80"),
        ("e.bin", 10**9 + 5, b""),
    ]
    for path in FILES:
        offset = 10**9 - rng.randrange(9000)
        for _ in range(12):
            payload = rng.randbytes(rng.choice([1, 2, 33, 400, 5000]))
            rows.append((path, offset, payload))
            offset += len(payload) + rng.choice([0, 0, 1, 100])
    return rows


def _generate_mirror_blocks(blocks):
    corrupted = [
        (path, offset, b"\x81") for path, offset, _ in blocks if path == "far.bin"
    ]
    unchanged = [block for block in blocks[:-1] if block[0] not in ("far.bin", "a.bin")]
    return [*corrupted, *unchanged, ("extra.bin", 0, b"x")]


def _generate_requests(rng):
    paths = [*FILES * 3, "empty.bin", "far.bin", "e.bin", "unknown.bin", None]
    offsets = [
        None,
        -1,
        0,
        4_999_999_999,
        2**63 - 1,
        *range(10**9 - 9000, 10**9 + 9000, 1001),
    ]
    lengths = [None, -1, 0, 1, 2, 1000, 1000, 9000]
    return [(n, *map(rng.choice, (paths, offsets, lengths))) for n in range(150)]


def write_tables(output_dir, seed=0, empty=False):
    """Write all test tables to `output_dir`. If `empty` is set, write them with no rows."""
    rng = random.Random(seed)
    blocks = _generate_blocks(rng)
    connections = [
        (_generate_time(rng), rng.choice(IDS), *_generate_traffic_fields(rng))
        for _ in range(400)
    ]
    line_ids = rng.sample(range(-50, 500), 110)
    decisions = [
        (line_id, rng.choice(IDS), rng.choice(VERDICTS)) for line_id in line_ids
    ]
    tables = [
        (datasets.PACKET_TRACE, _generate_packets(rng)),
        (datasets.CONN_TRACE, connections + connections[:20]),
        (datasets.FIREWALL_DECISIONS, [*decisions, (999, "untraced", "Blocked")]),
        (datasets.CORPUS_LINES, _generate_corpus(rng)),
        (datasets.DOCUMENTS, _generate_documents(rng)),
        (datasets.RECORD_LINES, _generate_records(rng)),
        (datasets.TRACT_LINES, _generate_tracts(rng)),
        (datasets.REPO_LINES, _generate_repos(rng)),
        (datasets.CITATION_LINES, _generate_citations(rng)),
        (datasets.FILE_BLOCKS, blocks),
        (datasets.MIRROR_BLOCKS, _generate_mirror_blocks(blocks)),
        (datasets.BYTE_RANGES, _generate_requests(rng)),
    ]
    for dataset, rows in tables:
        write_parquet(dataset.path(output_dir), [] if empty else rows, dataset.schema)
    return str(output_dir)
