"""Tests that the longest matching URL rule takes precedence, regardless of hash prefix collisions."""

import itertools
import random

import pytest

from riskloom.llm.urls import ALLOW, BLOCK, RULE_SCHEMA, evaluate_url_rules
from riskloom.operators.frames import create_small_dataframe
from tests.llm.support import to_row_multiset, make_pages_df


def test_matches_brute_force_with_hash_collisions_and_shuffle_join(
    spark, no_broadcasts
):
    rng = random.Random(4)
    hosts = [
        ".".join(labels)
        for size in (1, 2, 3)
        for labels in itertools.product(["a", "b", "ab"], repeat=size)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y", "/x/y/z", "/é/"]
    rules = [
        (rng.choice([ALLOW, BLOCK]), rng.choice(hosts), rng.choice(paths))
        for _ in range(80)
    ]
    host_path_pairs = list(itertools.product([*hosts, "deep.a.b.a.b", "other"], paths))

    def find_longest_match(host, path):
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=(BLOCK, None))
        return host, path, rule, verdict

    pages_df = make_pages_df(
        spark,
        [
            (n, f"https://{host.upper()}{path}?q=/x/", None)
            for n, (host, path) in enumerate(host_path_pairs)
        ],
    )
    verdicts_df = evaluate_url_rules(
        pages_df,
        create_small_dataframe(spark, rules, RULE_SCHEMA),
        default=BLOCK,
        prefix_bytes=1,
    )
    assert to_row_multiset(verdicts_df) == to_row_multiset(
        (n, *find_longest_match(*pair)) for n, pair in enumerate(host_path_pairs)
    )


def test_handles_duplicate_rows_null_ids_and_incomplete_rules(spark):
    rows = (
        [(1, "http://a.test/x", None)] * 2
        + [(None, None, None)] * 2
        + [(2, f"http://a.test/{'y/' * 50_000}", None)]
    )
    rules = [
        (BLOCK, "A.test", None),
        (ALLOW, "a.test", ""),
        (None, "a.test", "/x"),
        (BLOCK, None, "/"),
    ]
    verdicts_df = evaluate_url_rules(
        make_pages_df(spark, rows), create_small_dataframe(spark, rules, RULE_SCHEMA)
    ).select("page_id", "rule", "verdict")
    assert to_row_multiset(verdicts_df) == {
        (1, "a.test", BLOCK): 2,
        (None, None, ALLOW): 2,
        (2, "a.test", BLOCK): 1,
    }
    default_verdicts_df = evaluate_url_rules(
        make_pages_df(spark, rows), create_small_dataframe(spark, [], RULE_SCHEMA)
    )
    assert to_row_multiset(default_verdicts_df.select("verdict")) == {(ALLOW,): 5}


@pytest.mark.parametrize("rule", [("deny", "a.test", "/"), (BLOCK, "a.test", "x")])
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="A rule must"):
        evaluate_url_rules(
            make_pages_df(spark, []), create_small_dataframe(spark, [rule], RULE_SCHEMA)
        )
