"""Tests for URL filtering by rules and inferred path templates."""

import random

import pytest

from gagespark.llm.recipe import URL_RULES
from gagespark.llm.url_filter import Rule, TemplateSettings, filter_urls
from tests.llm import brute_force
from tests.llm.corpus import collect_by_id, create_df_with_conflicts

SCHEMA = "page_id long, url string, unwanted boolean"


def make_slug(number):
    return "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_applies_longest_matching_rule(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "https://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "http://É.net?u=http://b.net/": ("É.net", "", None, "allow"),
        "example.net/de/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages_df = create_df_with_conflicts(
        spark, [(page_id, url, None) for page_id, url in enumerate(cases)], SCHEMA
    )
    assert collect_by_id(
        filter_urls(pages_df, URL_RULES), "host", "path", "rule", "verdict"
    ) == dict(enumerate(cases.values()))


def test_breaks_rule_length_ties_by_list_order(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/x/")]
    pages_df = create_df_with_conflicts(spark, [(1, "http://a.org/x/1", None)], SCHEMA)
    assert [
        filter_urls(pages_df, ordered_rules).first().verdict
        for ordered_rules in (rules, rules[::-1])
    ] == ["allow", "block"]


@pytest.mark.parametrize(
    "task_bytes", [2**20, 6000], ids=["in tasks", "on the cluster"]
)
def test_template_tree_matches_brute_force_with_blocking_templates(spark, task_bytes):
    rng, rows = random.Random(0), []
    unwanted_rates = {
        "tag": 0.95,
        "label": 0.9,
        "news": 0.05,
        "blog": 0.1,
        "shop": 0.5,
        "": 0.3,
    }
    for page_id in range(3000):
        segments = rng.choices(list(unwanted_rates), k=rng.randint(1, 4))
        path = "/".join(
            [*segments, rng.choice([make_slug(page_id), f"{page_id}.html", "index"])]
        )
        unwanted = (
            rng.random() < unwanted_rates[segments[-1]] if rng.random() < 0.7 else None
        )
        rows.append((page_id, f"http://{rng.choice('aaabbc')}.org/{path}", unwanted))
    result_df = filter_urls(
        create_df_with_conflicts(spark, rows, SCHEMA),
        settings=TemplateSettings(task_bytes=task_bytes),
    )
    expected = brute_force.infer_url_templates([row[1:] for row in rows])
    assert collect_by_id(result_df, "template", "purity", "verdict") == expected
    assert 100 < sum(verdict == "block" for *_, verdict in expected.values()) < 1500


def test_variable_segment_at_depth_twelve_becomes_wildcard(spark):
    prefix = "".join(f"/{make_slug(level)}" for level in range(11))
    rows = [
        (
            n,
            f"http://a.org{prefix}/{make_slug(n)}/{'bad' if n % 2 else 'good'}",
            bool(n % 2),
        )
        for n in range(20)
    ]
    verdicts = [(f"{prefix}/*/good", "allow"), (f"{prefix}/*/bad", "block")]
    result_df = filter_urls(create_df_with_conflicts(spark, rows, SCHEMA))
    assert collect_by_id(result_df, "template", "verdict") == {
        n: verdicts[n % 2] for n in range(20)
    }


def test_templates_merge_similar_branches_and_classify_unlabelled_urls(
    spark, like_a_cluster
):
    training_rows = [
        (f"http://a.org/{segment}/{make_slug(n)}", True)
        for segment in ("label", "tag")
        for n in range(5)
    ]
    training_rows += [(f"http://a.org/news/{n}.html", n < 3) for n in range(30)]
    training_rows += [(f"http://b.org/tag/{make_slug(n)}", True) for n in range(5)]
    training_rows += [(f"http://a.org/shop/{make_slug(n)}", None) for n in range(9)]
    unseen_urls = [
        "http://a.org/tag/new",
        "http://a.org/news/77.html",
        "http://b.org/tag/new",
        "http://a.org/shop/new",
    ]
    rows = [(None, *row) for row in training_rows] + [
        (page_id, url, None) for page_id, url in enumerate(unseen_urls)
    ]
    result_df = filter_urls(create_df_with_conflicts(spark, rows, SCHEMA))
    assert result_df.count() == len(rows)
    assert collect_by_id(
        result_df.dropna(subset="page_id"), "template", "purity", "verdict"
    ) == {
        0: ("/{label..tag}/*", pytest.approx(11 / 13), "block"),
        1: ("/news/*.html", pytest.approx(4 / 33), "allow"),
        2: ("/tag/*", pytest.approx(6 / 8), "allow"),
        3: ("/shop/*", pytest.approx(1 / 3), "allow"),
    }


def test_classifies_deep_paths_without_truncation_and_counts_duplicate_rows(spark):
    deep_url = "http://a.org" + "/loop" * 5000
    rows = [(1, f"{deep_url}/bad", True)] * 8 + [(2, f"{deep_url}/good", False)] * 8
    result_df = filter_urls(create_df_with_conflicts(spark, rows, SCHEMA))
    assert (
        sorted((row.page_id, row.verdict) for row in result_df.collect())
        == [(1, "block")] * 8 + [(2, "allow")] * 8
    )


def test_deep_tree_preserves_segment_at_every_level(spark):
    prefix = "".join(f"/{make_slug(level)}" for level in range(9))
    rows = [
        (n, f"http://a.org{prefix}/{'bad' if n % 2 else 'good'}", bool(n % 2))
        for n in range(16)
    ]
    result_df = filter_urls(create_df_with_conflicts(spark, rows, SCHEMA))
    verdicts = [(f"{prefix}/good", "allow"), (f"{prefix}/bad", "block")]
    assert collect_by_id(result_df, "template", "verdict") == {
        n: verdicts[n % 2] for n in range(16)
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(create_df_with_conflicts(spark, [], SCHEMA), URL_RULES).collect()
        == []
    )
