"""Tests for URL filtering. All hosts and pages are synthetic."""

import pytest

from civiclean.llm.url_filter import RULE_SCHEMA, apply_url_rules
from civiclean.llm.web import extract_alias_links
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows

PAGE_SCHEMA = "url string, html string"
LINK_SCHEMA = "url string, target string"


@pytest.fixture
def rules(spark):
    rule_rows = [
        ("allow", "org", "/"),
        ("block", "example.org", "/es/"),
        ("allow", "example.org", "/es/docs"),
        ("block", "BAD.test", "/"),
        ("block", "tie.test", "/"),
        ("allow", "tie.test", "/"),
        (None, "net", "/"),
        ("block", None, "/"),
    ]
    return create_literal_df(spark, rule_rows, RULE_SCHEMA)


def test_longest_matching_rule_takes_precedence(spark, rules, as_if_large):
    expected = [
        (
            "https://WWW.Example.org/es/1?x=/#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "https://example.org/es/docs/1",
            "example.org",
            "/es/docs/1",
            "example.org/es/docs",
            "allow",
        ),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("https://notexample.org/es/1", "notexample.org", "/es/1", "org/", "allow"),
        ("https://example.org?to=http://bad.test/", "example.org", "", None, "allow"),
        ("ftp://É.bad.test/\n", "É.bad.test", "/\n", "bad.test/", "block"),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("http://a.net/" + "x" * 100_000, "a.net", "/" + "x" * 100_000, None, "allow"),
        ("bad.test/1", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages_df = create_literal_df(
        spark, [(row[0], None) for row in expected], PAGE_SCHEMA
    )
    pages_df = with_conflicting_columns(pages_df, ["host", "action", "address"])
    verdicts_df = apply_url_rules(
        pages_df, rules, extract_alias_links(pages_df)
    ).filter("action = 'mine'")
    assert_same_rows(
        verdicts_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_block_propagates_to_aliases_unless_one_is_allowed(spark, rules, as_if_large):
    chain = [
        (f"http://hop.test/{n}", f"https://hop.test/{n + 1}#top") for n in range(12)
    ]
    links = [
        *chain,
        ("http://hop.test/12", "http://bad.test/never-crawled"),
        ("http://bad.test/old", "http://moved.test/"),
        ("http://moved.test/", "http://bad.test/old"),
        ("http://mirror.test/", "http://bad.test/copy"),
        ("http://bad.test/copy", "http://good.org/"),
        (None, "http://bad.test/"),
        ("no scheme", "http://bad.test/"),
    ]
    expected = [
        ("http://HOP.test/0", "block", "bad.test/"),
        ("http://hop.test/0?page=2", "allow", None),
        ("https://moved.test/", "block", "bad.test/"),
        ("http://mirror.test/", "allow", None),
        ("http://bad.test/copy", "block", None),
        ("http://good.org/", "allow", None),
        ("no scheme", "allow", None),
        (None, "allow", None),
    ]
    pages_df = create_literal_df(spark, [row[:1] for row in expected], "url string")
    verdicts_df = apply_url_rules(
        pages_df, rules, create_literal_df(spark, links * 2, LINK_SCHEMA)
    )
    assert_same_rows(verdicts_df.select("url", "verdict", "inherited_rule"), expected)


def test_extracts_alias_links_from_html(spark):
    targets_by_html = {
        '<link rel="canonical" href="https://b.test/x?a=1&amp;b=2">': "https://b.test/x?a=1&b=2",
        "<LINK HREF='../up' REL=canonical>": "http://a.test/up",
        '<meta http-equiv="Refresh" content="0; URL=\'//c.test/\'">': "http://c.test/",
        '<link rel=canonical href="http://[broken">': None,
    }
    ignored_html = [
        '<!-- <link rel="canonical" href="/old"> -->',
        "<script>write('<link rel=canonical href=/js>')</script>",
        '<link rel="stylesheet" href="/canonical.css"><meta http-equiv="refresh" content="30">',
        "<link " * 20_000,
        None,
    ]
    pages_df = create_literal_df(
        spark,
        [
            ("http://a.test/dir/page", html)
            for html in [*targets_by_html, *ignored_html]
        ],
        PAGE_SCHEMA,
    )
    assert_same_rows(
        extract_alias_links(pages_df).select("target"),
        [(target,) for target in targets_by_html.values()],
    )


def test_handles_empty_pages_or_rules(spark, rules):
    pages_df = create_literal_df(spark, [("http://bad.test/", "")], PAGE_SCHEMA)
    assert apply_url_rules(
        pages_df.limit(0), rules, extract_alias_links(pages_df.limit(0))
    ).isEmpty()
    assert (
        apply_url_rules(pages_df, rules.limit(0), extract_alias_links(pages_df))
        .first()
        .verdict
        == "allow"
    )
