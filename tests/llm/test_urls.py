import itertools
import random

import pytest

from feedlens.llm.queries import SITE_RULES
from feedlens.llm.urls import (
    apply_site_rules,
    apply_token_rules,
    filter_urls,
    mine_token_rules,
    site_rule_table,
)
from tests.llm.support import collect_sorted
from tests.support import assert_rows, table

# All URLs in these tests are synthetic.
SITE_CASES = [
    (
        "https://A.Example.NET/en/x?q=/de/#f",
        "a.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://net/", "net", "/", "net/", "block"),
    ("http://example.net?x=/", "example.net", "", None, None),
    ("http://example.net:80/", "example.net:80", "/", None, None),
    ("x://É.org/fr/a://b\nc", "É.org", "/fr/a://b\nc", "org/fr/", "allow"),
    ("http://example.com/de", "example.com", "/de", None, None),
    ("example.net/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def test_applies_longest_matching_site_rule(spark):
    pages_df = table(spark, "url string", [case[:1] for case in SITE_CASES])
    assert_rows(
        apply_site_rules(pages_df, site_rule_table(spark, SITE_RULES)), SITE_CASES
    )


def test_mined_rules_match_brute_force_and_require_all_tokens(spark):
    rng, examples = random.Random(0), {}
    for i in range(300):
        host = rng.choice(["free", "news", "shop"])
        path = rng.choice(["chips", "books"])
        tokens = frozenset([f"host:{host}", "host:test", f"path:{path}"])
        examples[f"http://{host}.test/{path}/{i}"] = tokens, (
            "block" if host + path == "freechips" else "allow"
        )

    expected = []
    vocabulary = sorted(frozenset().union(*(tokens for tokens, _ in examples.values())))
    for size, verdict in itertools.product((1, 2, 3), ("allow", "block")):
        for itemset in itertools.combinations(vocabulary, size):
            matching = [
                example for example in examples.values() if example[0] >= set(itemset)
            ]
            supporting = [tokens for tokens, label in matching if label == verdict]
            is_closed = supporting and frozenset.intersection(*supporting) == set(
                itemset
            )
            if is_closed and len(supporting) >= 0.95 * len(matching):
                expected.append(
                    (
                        list(itemset),
                        verdict,
                        len(supporting) / len(matching),
                        len(supporting) / 300,
                    )
                )
    labelled = [(url, verdict) for url, (_, verdict) in examples.items()]
    rules_df = mine_token_rules(
        table(
            spark,
            "url string, verdict string",
            [*labelled, labelled[0], ("x://y/", None)],
        )
    )
    assert_rows(rules_df, expected)

    unseen_urls = [
        "https://FREE.other.test/a/chips",
        "https://free.test/fish",
        "https://chips.test/free",
        None,
    ]
    result_df = apply_token_rules(
        table(spark, "page_id long, url string", enumerate(unseen_urls)), rules_df
    )
    assert [row.mined_verdict for row in collect_sorted(result_df, "page_id")] == [
        "block",
        None,
        None,
        None,
    ]


def random_path_rules():
    rng = random.Random(0)
    paths = [rng.sample(range(13), 10) for _ in range(40)]
    return [
        (path, "block" if {0, 1} <= set(path) or rng.random() < 0.1 else "allow")
        for path in paths
    ]


def nested_path_rules():
    # Each of the 40 tokens occurs in a different set of examples.
    return [
        (range(depth), "block" if depth > 20 else "allow") for depth in range(1, 41)
    ]


@pytest.mark.parametrize(
    "paths", [random_path_rules(), nested_path_rules()], ids=["scattered", "nested"]
)
def test_mined_rules_match_brute_force_with_many_frequent_tokens(spark, paths):
    examples = [
        (frozenset(["host:test", *(f"path:{segment}" for segment in path)]), label)
        for path, label in paths
    ]
    expected = []
    for verdict in ("allow", "block"):
        closed_itemsets = set()
        for tokens in (tokens for tokens, label in examples if label == verdict):
            closed_itemsets |= {tokens, *(tokens & other for other in closed_itemsets)}
        for itemset in closed_itemsets:
            verdicts = [label for tokens, label in examples if tokens >= itemset]
            support_count = verdicts.count(verdict)
            if support_count >= 3 and support_count / len(verdicts) >= 0.95:
                expected.append(
                    (
                        sorted(itemset),
                        verdict,
                        support_count / len(verdicts),
                        support_count / len(examples),
                    )
                )
    labelled = [
        ("http://test/" + "/".join(map(str, path)), label) for path, label in paths
    ]
    assert any(len(tokens) > 8 for tokens, *_ in expected)
    assert_rows(
        mine_token_rules(table(spark, "url string, verdict string", labelled)), expected
    )


def test_filter_generalizes_to_similar_urls_and_handles_edge_cases(spark):
    # With 60 shared tokens, enumerating every subset would be infeasible.
    path_suffix = "/".join(f"part{i}" for i in range(60))
    site_urls = [
        f"http://site{i}.example.{tld}/de/{path_suffix}"
        for i in range(5)
        for tld in ("net", "com")
    ]
    other_urls = [
        f"http://example.org/de/{path_suffix}",
        "http://example.org/" + "long/" * 20_000,
        None,
        None,
    ]
    rows = [(i, url, "clash", 1) for i, url in enumerate(site_urls + other_urls)]
    pages_df = table(
        spark,
        "page_id long, url string, Verdict string, address int",
        [*rows, rows[-1]],
    )
    actual = collect_sorted(
        filter_urls(pages_df, site_rule_table(spark, SITE_RULES)), "page_id"
    )
    assert [row.verdict for row in actual] == ["block"] * 11 + ["allow"] * 4
    assert actual[10].rule is None and actual[10].mined_rule and actual[10].address == 1


def test_allows_all_urls_without_rules(spark):
    result_df = filter_urls(
        table(spark, "url string", [("http://a.net/",)]), site_rule_table(spark, {})
    )
    assert [(row.rule, row.verdict) for row in result_df.collect()] == [(None, "allow")]
