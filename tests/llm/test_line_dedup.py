import random
from collections import Counter

from civiclean.llm.line_dedup import drop_boilerplate_lines
from civiclean.llm.web import html_to_text
from civiclean.operators.frames import create_literal_df
from tests.llm.corpus import EDGE_CASE_TEXTS, with_conflicting_columns, split_words
from tests.support import assert_same_rows, evaluate

PAGE_SCHEMA = "host string, text string"


def reference_line_dedup(pages, max_share, min_pages):
    page_counts = Counter(host for host, _ in pages)
    doc_freq = Counter(
        key
        for host, text in pages
        for key in {(host, line.strip()) for line in (text or "").split("\n")}
    )
    boilerplate = {
        key
        for key, n in doc_freq.items()
        if split_words(key[1])
        and n >= min_pages
        and n / page_counts[key[0]] > max_share
    }
    for host, text in pages:
        lines = (text or "").split("\n")
        content_lines = [
            line for line in lines if (host, line.strip()) not in boilerplate
        ]
        yield host, text and "\n".join(content_lines), len(lines) - len(content_lines)


def test_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    lines = ["menu", " menu\r", "", " ", "footer", *[f"line {n}" for n in range(30)]]
    pages = [
        (rng.choice(["a", "a", "b", None]), "\n".join(rng.choices(lines, k=n % 12)))
        for n in range(300)
    ]
    pages += [
        (host, text) for text in EDGE_CASE_TEXTS for host in ("a", "odd", "odd", "odd")
    ]
    pages += [("long", "\n".join(map(str, range(start, 40_000)))) for start in range(3)]
    pages_df = with_conflicting_columns(
        create_literal_df(spark, pages, PAGE_SCHEMA),
        ["kept", "boilerplate", "dropped_lines"],
    )
    for max_share in (0.05, 0.15):
        result_df = drop_boilerplate_lines(pages_df, "host", max_share).filter(
            "kept = 'mine'"
        )
        assert_same_rows(
            result_df.select("host", "text", "dropped_lines"),
            reference_line_dedup(pages, max_share, 3),
        )
    assert drop_boilerplate_lines(pages_df.limit(0), "host").isEmpty()


def test_line_frequency_threshold_applies_per_site(spark):
    page_counts = {"tiny": 2, "small": 5, "on the limit": 6, "large": 50}
    pages = [
        (host, f"page {n}" + "\nnotice" * 2 * (n < 3))
        for host, count in page_counts.items()
        for n in range(count)
    ]
    result_df = drop_boilerplate_lines(
        create_literal_df(spark, pages, PAGE_SCHEMA), "host", max_share=0.5
    )
    assert_same_rows(
        result_df.filter("dropped_lines > 0"),
        [("small", f"page {n}", 2) for n in range(3)],
    )


def test_ignores_only_leading_and_trailing_whitespace(spark):
    padded = ["log in", " \tlog in\r", "\x0clog in", "log in\x0b "]
    pages_df = create_literal_df(
        spark, [("a", line) for line in (*padded, "log\tin")], PAGE_SCHEMA
    )
    assert_same_rows(
        drop_boilerplate_lines(pages_df, "host"),
        [("a", "", 1)] * len(padded) + [("a", "log\tin", 0)],
    )


def test_counting_duplicate_pages_once_preserves_content_and_drops_footer(spark):
    stories = ["copied\nstory"] * 500 + [f"story {n}" for n in range(9)]
    pages = [
        ("a", story + "\nfooter" * story.startswith("story")) for story in stories
    ] + [("a", None)] * 500
    result_df = drop_boilerplate_lines(
        create_literal_df(spark, pages, PAGE_SCHEMA), "host", copies_count_once=True
    )
    assert_same_rows(
        result_df.select("text"), [(text,) for text in stories + [None] * 500]
    )


def test_html_to_text_extracts_lines(spark):
    markup = '<html><script>x="</p>"</script><ul><li><a href="/">Home</a></li></ul><!-- ad --><p>1 < 2 <b>so</b></p>'
    assert evaluate(spark, "html string", [markup, None], html_to_text("html")) == [
        "Home\n1 < 2 so",
        None,
    ]
