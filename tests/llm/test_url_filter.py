"""Tests for manual URL rules and for URL templates learned from synthetic sites."""

from pyspark.sql.functions import col

from tests.llm.support import in_order, get_sample_dir, read_sample_rows
from tests.support.build import make_df
from tests.support.compare import executed_plan
from tillwatch.llm import queries
from tillwatch.llm.url_filter import TemplateTreeConfig, filter_urls

PAGE_SCHEMA = "doc_id long, url string, spam boolean"


def make_site_pages(pattern: str, n_pages: int, spam: int | None) -> list[tuple]:
    """Create pages with a unique `number` and `title`. The first `spam` are spam; None leaves all unlabelled."""
    titles = [
        "".join(chr(ord("g") + int(digit)) for digit in str(number))
        for number in range(n_pages)
    ]
    urls = [
        pattern.format(number=number, title=title)
        for number, title in enumerate(titles)
    ]
    return [
        (f"https://{url}", None if spam is None else number < spam)
        for number, url in enumerate(urls)
    ]


def get_probe_verdicts(
    spark, crawled_pages: list[tuple], probe_urls: list[str], **options
) -> list[tuple]:
    rows = [
        (doc_id, *page)
        for doc_id, page in enumerate(
            [(f"https://{url}", None) for url in probe_urls] + crawled_pages
        )
    ]
    result_df = filter_urls(
        make_df(spark, PAGE_SCHEMA, rows), unwanted=col("spam"), **options
    )
    return in_order(result_df, "template", "verdict")[: len(probe_urls)]


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/1?x#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "://net/es/\nhttp://com/": ("net", "/es/\nhttp://com/", "net/es/", "block"),
        "x://É.internet/fr/": ("É.internet", "/fr/", None, "allow"),
        f"x://h{'/a' * 50_000}": ("h", "/a" * 50_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    result_df = filter_urls(
        make_df(spark, "doc_id long, url string", enumerate(cases)), queries.URL_RULES
    )
    assert in_order(result_df, "host", "path", "rule", "verdict") == list(
        cases.values()
    )
    assert "Python" not in executed_plan(result_df)


def test_templates_are_generalized_merged_and_blocked_per_host(cramped):
    crawled_pages = [
        *make_site_pages("a/tag/{title}/page{number}.html", 40, spam=39),
        *make_site_pages("a/news/{title}", 60, spam=3),
        *make_site_pages("a/blog/{title}", 30, spam=2),
        *make_site_pages("a/forum/{title}", 40, spam=18),
        *make_site_pages("a/unreviewed/{title}", 40, spam=None),
        *make_site_pages("b/tag/{title}/page{number}.html", 40, spam=0),
        *make_site_pages("c/0123456789abcdef{number}", 20, spam=20),
    ]
    expected = {
        "a/tag/new/page977.html": ("/tag/*/page{n}.html", "block"),
        "b/tag/new/page977.html": ("/tag/*/page{n}.html", "allow"),
        "a/news/new": ("/~news/*", "allow"),
        "a/blog/new": ("/~news/*", "allow"),
        "a/forum/new": ("/forum/*", "allow"),
        "a/unreviewed/new": ("/unreviewed/*", "allow"),
        "a/tag": ("/tag", "allow"),
        "c/f81d4fae-7dec-11d0-a765-00a0c91e6bf6": ("/{id}", "block"),
    }
    assert get_probe_verdicts(cramped, crawled_pages, list(expected)) == list(
        expected.values()
    )


def test_sparse_labels_block_only_when_pooled_across_merged_branches(spark):
    crawled_pages = (
        make_site_pages("lone/x/{number}", 5, 5)
        + make_site_pages("pair/x/{number}", 3, 3)
        + make_site_pages("pair/y/{number}", 3, 3)
    )
    actual = get_probe_verdicts(
        spark,
        crawled_pages,
        ["lone/x/9", "pair/x/9"],
        tree=TemplateTreeConfig(min_pages=3),
    )
    assert actual == [("/x/{n}", "allow"), ("/~y/{n}", "block")]


def test_query_returns_verdict_for_every_page(spark):
    result_df = queries.url_verdicts(spark, get_sample_dir())
    assert result_df.columns[:5] == ["page_id", "host", "path", "rule", "verdict"]
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.URL_RULES
    }
    for row, page in zip(
        sorted(result_df.collect()), read_sample_rows("pages"), strict=True
    ):
        assert f"://{row.host}{row.path}" in page[
            "url"
        ] and row.verdict == verdict_by_rule.get(row.rule, row.verdict)
