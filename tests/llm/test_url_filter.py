from pyspark.sql import functions as F

from telerelay.llm.url_filter import UrlRule, address, judge_urls, resolved

RULES = [UrlRule("block", "bad.example"), UrlRule("allow", "good.bad.example"), UrlRule("block", "news.example", "/ads/")]


def judged(spark, rows, **more):
    """Verdicts of made-up pages, given as (url, html)."""
    pages = spark.createDataFrame([(i, *row, "own") for i, row in enumerate(rows)], "page_id long, url string, html string, rule string")
    return [r[1:] for r in sorted(tuple(r) for r in judge_urls(pages.repartition(3), RULES, **more).collect())]


def test_own_rules(spark):
    urls = [None, "", "no address", "HTTP://Bad.Example", "http://BAD.example/X?y#z", "x://a.bad.example/", "http://notbad.example/", "http://www.good.bad.example/q://r", "http://news.example/ads", "http://news.example/ads/1"]
    assert judged(spark, [(url, None) for url in urls]) == [
        ("", "", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.example", "", None, "allow"),
        ("bad.example", "/X", "bad.example/", "block"),
        ("a.bad.example", "/", "bad.example/", "block"),
        ("notbad.example", "/", None, "allow"),
        ("www.good.bad.example", "/q://r", "good.bad.example/", "allow"),
        ("news.example", "/ads", None, "allow"),
        ("news.example", "/ads/1", "news.example/ads/", "block"),
    ]


def test_aliases_share_a_block_unless_one_is_allowed(spark):
    canonical = lambda url: f'<head><LINK href="{url}" class=x rel="canonical">'
    refresh = lambda url: f"<meta http-equiv=refresh content=\"0; url='{url}'\">"
    pages = [
        ("http://mirror.example/a#top", canonical("https://Bad.example/a")),
        ("http://mirror.example/b", refresh("/a")),
        ("http://far.example/", canonical("//mirror.example/b#x")),
        ("http://far.example/", None),
        ("http://both.example/1", canonical("http://bad.example/c")),
        ("http://both.example/2", canonical("http://bad.example/c")),
        ("http://good.bad.example/c", canonical("http://both.example/2")),
        ("http://alone.example/", canonical("http://alone.example/#self") + "<link rel=next href=http://bad.example/>"),
        ("http://seen.example/", "<link " * 50_000),
    ]
    redirects = spark.createDataFrame([("http://seen.example/", "http://bad.example/"), (None, "http://bad.example/")], "source string, target string")
    verdicts = [row[-1] for row in judged(spark, pages, redirects=redirects)]
    assert verdicts == ["block"] * 4 + ["allow"] * 4 + ["block"]


def test_links_are_resolved_like_a_browser_does(spark):
    base = "http://a.example/x/y?q=1"
    cases = {"z": "http://a.example/x/z", "/z": "http://a.example/z", "?p": "http://a.example/x/y?p", "//b.example": "http://b.example", "mailto:x": None, "#x": None, "Ftp://B/c&amp;d#e": "ftp://b/c&d"}
    frame = spark.createDataFrame([(link,) for link in cases], "link string")
    assert dict(frame.select("link", address(resolved(F.col("link"), F.lit(base)))).collect()) == cases
    assert spark.createDataFrame([("z",)], "link string").select(resolved(F.col("link"), F.lit("http://a.example"))).first()[0] == "http://a.example/z"


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert judge_urls(empty, RULES).collect() == []
