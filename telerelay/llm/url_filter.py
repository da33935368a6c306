"""Block and allow rules for web pages, which hold for every address of a page.

A rule names a host with all its subdomains and the beginning of a path.  A
blocked site can often be reached by other addresses that no rule names.  So
addresses that lead to each other are taken for the same page: a canonical
link or a refresh in a page's HTML, or a redirect that a crawler has recorded,
is an edge between two addresses, and the connected components of these edges
are groups of aliases.

1. A page with a rule of its own keeps that rule's verdict.
2. Otherwise a rule that allows any of its aliases allows it,
3. then a rule that blocks any of its aliases blocks it.
4. Everything else is allowed.

All of it is joins, aggregates and SQL expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telerelay.llm.components import connected_components
from telerelay.llm.storage import write_shared

# HTML attributes may come in any order; a tag that never ends stops at the next one.
CANONICAL = r"""(?i)<link\b(?=[^<>]*\brel\s*=\s*["']?canonical\b)[^<>]*?\bhref\s*=\s*["']?([^"'\s<>]+)"""
REFRESH = r"""(?i)<meta\b(?=[^<>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^<>]*?\burl\s*=\s*["']?([^"'\s<>]+)"""


@dataclass(frozen=True)
class UrlRule:
    """``verdict`` ('allow' or 'block') for ``host``, its subdomains, and paths that begin with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, '?' or '#', A-Z in lower case; empty without ``://``."""
    return _lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """What follows the host up to '?' or '#'; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def deciding_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The longest rule that fits, as a struct with ``rule`` and ``verdict``; null if none does.

    Of rules of equal length one that allows comes first.
    """
    ordered = sorted(rules, key=lambda r: (-len(r.host + r.path), r.verdict, r.host))
    fits = lambda r: ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
    named = lambda r: F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))
    return F.coalesce(*[F.when(fits(r), named(r)) for r in ordered], F.lit(None))


def address(url: Column) -> Column:
    """``url`` as it names a page: A-Z of the host in lower case, no fragment; null without ``://``."""
    parts = [F.regexp_extract(url, rf"(?s)^(.*?://)([^/?#]*)([^#]*)", i) for i in (1, 2, 3)]
    return F.when(url.contains("://"), F.concat(F.lower(parts[0]), _lower_ascii(parts[1]), parts[2]))


def resolved(link: Column, base: Column) -> Column:
    """The address that ``link`` means in the page at ``base``; null if it names no other page.

    Parts of a path that read '..' stay as they are.
    """
    link = F.replace(link, F.lit("&amp;"), F.lit("&"))
    before = lambda pattern: F.regexp_extract(base, pattern, 1)
    return F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link).when(
        (link == "") | link.startswith("#") | link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None)
    ).when(link.startswith("//"), F.concat(before("^([^:]*:)"), link)).when(
        link.startswith("/"), F.concat(before("^(.*?://[^/?#]*)"), link)
    ).when(link.startswith("?"), F.concat(before("^([^?#]*)"), link)).otherwise(
        F.concat(before("^(.*?://[^/?#]*)"), F.coalesce(F.nullif(before(r"^.*?://[^/?#]*(/(?:[^?#]*/)?)"), F.lit("")), F.lit("/")), link)
    )


def page_links(pages: DataFrame) -> DataFrame:
    """``(source, target)``: addresses joined by a canonical link or a refresh in a page's HTML."""
    found = lambda pattern: F.nullif(F.regexp_extract("html", pattern, 1), F.lit(""))
    links = pages.select(address(F.col("url")).alias("source"), F.explode(F.array(found(CANONICAL), found(REFRESH))).alias("link"))
    return links.where(F.col("link").isNotNull()).select("source", address(resolved(F.col("link"), F.col("source"))).alias("target"))


def blocked_aliases(links: DataFrame, rules: list[UrlRule]) -> DataFrame:
    """``alias``: digests of the addresses that ``links`` (``source``, ``target``) join to a blocked one and to none allowed."""
    digest = lambda url: F.unhex(F.md5(url))
    edges = write_shared(links.where("source <> target"), "alias_links")
    groups = write_shared(connected_components(edges.select(digest("source").alias("a"), digest("target").alias("b"))), "alias_groups")
    ends = edges.select(F.explode(F.array("source", "target")).alias("url"))
    verdict = deciding_rule(url_host(F.col("url")), url_path(F.col("url")), rules)["verdict"]
    ruled = ends.select(digest("url").alias("node"), verdict.alias("verdict")).where("verdict is not null").distinct()
    # Read from files, so that Spark can split the join at a large group.
    decided = write_shared(groups.join(ruled, "node").groupBy("component").agg(F.min("verdict").alias("verdict")), "alias_verdicts")
    return groups.join(decided.where("verdict = 'block'"), "component").select(F.col("node").alias("alias"))


def judge_urls(pages: DataFrame, rules: list[UrlRule], redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages``.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored.
    ``redirects`` (``source``, ``target``) adds redirects that a crawler has
    seen.  ``rule`` is the page's own rule, as host and path, and null where
    the verdict comes from aliases or nothing speaks against the page.  A url
    that is null or has no ``://`` has an empty host and path, no aliases, and
    is allowed.  Repeated rows are judged alike and all returned; an empty
    table gives an empty result.
    """
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(address(F.col("source")), address(F.col("target"))))
    judged = pages.select("page_id", "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    judged = judged.withColumn("own", deciding_rule(F.col("host"), F.col("path"), rules))
    # Pages without an address get a key that no address has, rather than all the same one.
    key = F.unhex(F.md5(F.coalesce(address(F.col("url")), F.col("page_id").cast("string"), F.lit(""))))
    joined = judged.withColumn("key", key).join(blocked_aliases(links, rules), F.col("key") == F.col("alias"), "left")
    verdict = F.coalesce("own.verdict", F.when(F.col("alias").isNotNull(), F.lit("block")), F.lit("allow"))
    return joined.select("page_id", "host", "path", F.col("own.rule").alias("rule"), verdict.alias("verdict"))
