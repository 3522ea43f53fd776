import random
from collections import Counter
from itertools import combinations

import pytest

from tallymill.llm.queries import HOST_RULES
from tallymill.llm.url_filter import judge_urls, mine_block_rules
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, make_dataframe

LABELLED_URLS_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed, n_urls):
    """Yield (url, tokens, blocked), blocking "casino" hosts and paths with "free" and "pills"."""
    rng = random.Random(seed)
    for _ in range(n_urls):
        domain = rng.choice(["casino", "news", "shop", "wiki"])
        tld = rng.choice(["test", "example"])
        path = rng.sample(["free", "pills", "help", "maps", "mail"], 2)
        tokens = {
            f"host:{domain}",
            f"host:{tld}",
            "path:0",
            *(f"path:{part}" for part in path),
        }
        url = f"https://{domain}.{tld}/{path[0]}/{path[1]}-{rng.randrange(999)}"
        yield url, tokens, domain == "casino" or set(path) == {"free", "pills"}


def brute_force_rules(baskets):
    """Search all token subsets for minimal rules meeting the support and confidence thresholds."""
    n_total, n_blocked = Counter(), Counter()
    for tokens, blocked in baskets:
        sizes = range(1, len(tokens) + 1)
        subsets = [
            items for size in sizes for items in combinations(sorted(tokens), size)
        ]
        n_total.update(subsets)
        n_blocked.update(subsets * blocked)
    candidates = [
        items for items, n in n_blocked.items() if n >= 5 and n / n_total[items] >= 0.95
    ]
    return [
        (
            list(items),
            n_blocked[items],
            n_blocked[items] / len(baskets),
            n_blocked[items] / n_total[items],
        )
        for items in candidates
        if not any(set(other) < set(items) for other in candidates)
    ]


@pytest.fixture(scope="module")
def mined(spark):
    rows = [(url, blocked) for url, _, blocked in generate_labelled_urls(0, 400)]
    return mine_block_rules(
        with_conflicting_columns(
            make_dataframe(
                spark, rows + [("http://news.test/", None)], LABELLED_URLS_SCHEMA
            )
        )
    )


def test_mined_rules_are_minimal_and_meet_support_and_confidence(mined):
    n_total, n_blocked = Counter(), Counter()
    for _, tokens, blocked in generate_labelled_urls(0, 400):
        subsets = [
            items for size in (1, 2, 3) for items in combinations(sorted(tokens), size)
        ]
        n_total.update(subsets)
        n_blocked.update(subsets * blocked)
    candidates = [
        items for items, n in n_blocked.items() if n >= 5 and n / n_total[items] >= 0.95
    ]
    minimal = [
        items
        for items in candidates
        if not any(set(other) < set(items) for other in candidates)
    ]
    assert sorted(minimal) == [("host:casino",), ("path:free", "path:pills")]
    expected = [
        (list(items), n_blocked[items], n_blocked[items] / 400, 1.0)
        for items in minimal
    ]
    assert_rows(mined.drop("token"), expected)


def test_mined_rules_classify_held_out_urls(spark, mined, salting):
    held_out = list(generate_labelled_urls(1, 300))
    pages_df = make_dataframe(
        spark,
        [(n, sample[0]) for n, sample in enumerate(held_out)],
        "page_id bigint, url string",
    )
    expected = [
        (n, "block" if sample[2] else "allow") for n, sample in enumerate(held_out)
    ]
    assert_rows(judge_urls(pages_df, [], mined).select("page_id", "verdict"), expected)


def test_longest_host_rule_takes_precedence_and_invalid_urls_have_empty_parts(
    spark, mined
):
    long_path = "/a" * 50_000 + "/free/pills"
    cases = [
        (
            "HTTP://WWW.Example.ORG/es/x?a=/b#c",
            "www.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://casino.example.org/", "casino.example.org", "/", "org/", "allow"),
        ("http://casino.example.org?x=/", "casino.example.org", "", None, "block"),
        ("x://com/de/\n://org/", "com", "/de/\n://org/", "com/de/", "block"),
        ("http://É.example.com:80/de/", "É.example.com:80", "/de/", None, "allow"),
        (f"http://news.test{long_path}", "news.test", long_path, None, "block"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_dataframe(
            spark, [(None, case[0]) for case in cases], "page_id bigint, url string"
        )
    )
    verdicts_df = judge_urls(pages_df, HOST_RULES, mined).select(
        "host", "path", "rule", "verdict"
    )
    assert_rows(verdicts_df, [case[1:] for case in cases])


def test_frequent_long_url_does_not_cause_itemset_explosion(spark):
    words = [first + second for first in "abcdef" for second in "uvwxyz"]
    rows = [(f"http://news.test/{'/'.join(words)}", True)] * 20
    rows += [("http://news.test/", False)] * 40
    rules_df = mine_block_rules(make_dataframe(spark, rows, LABELLED_URLS_SCHEMA))
    assert_rows(rules_df.select("items"), [([f"path:{word}"],) for word in words])


def test_mines_rule_from_tokens_twenty_positions_apart(spark):
    path = "/".join("abcdefghijklmnopqr")
    urls = [
        f"http://{domain}.test/{path}?{key}"
        for domain in ("shop", "news")
        for key in ("aff", "q")
    ]
    rows = [(url, url == urls[0]) for url in urls] * 10
    rules_df = mine_block_rules(make_dataframe(spark, rows, LABELLED_URLS_SCHEMA))
    assert_rows(rules_df.drop("token"), [(["host:shop", "query:aff"], 10, 0.25, 1.0)])
    pages_df = make_dataframe(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )
    verdicts_df = judge_urls(pages_df, [], rules_df).select("page_id", "verdict")
    assert_rows(verdicts_df, [(0, "block"), (1, "allow"), (2, "allow"), (3, "allow")])


def test_mines_all_pairs_from_long_url_of_individually_allowed_tokens(spark, salting):
    words = [first + second for first in "abcdef" for second in "uvwxyz"]
    rows = [(f"http://news.test/{'/'.join(words)}", True)] * 10
    rows += [(f"http://news.test/{word}", False) for word in words]
    pairs = combinations([f"path:{word}" for word in words], 2)
    rules_df = mine_block_rules(make_dataframe(spark, rows, LABELLED_URLS_SCHEMA))
    assert_rows(rules_df.select("items"), [(list(pair),) for pair in pairs])


def test_rules_of_any_length_match_brute_force(spark):
    rng, rows, baskets = random.Random(0), [], []
    for _ in range(900):
        words = [word for word in "abcdefghij" if rng.random() < 0.6]
        blocked = (
            set("abcd") <= set(words)
            or set("efghij") <= set(words)
            or rng.random() < 0.1
        )
        rows.append((f"http://test/{'/'.join(words)}", blocked))
        baskets.append((["host:test", *(f"path:{word}" for word in words)], blocked))
    expected = brute_force_rules(baskets)
    assert {4, 6} <= {len(rule[0]) for rule in expected}
    assert_rows(
        mine_block_rules(make_dataframe(spark, rows, LABELLED_URLS_SCHEMA)).drop(
            "token"
        ),
        expected,
    )
