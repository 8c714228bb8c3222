"""URL filtering with block and allow rules that reach a page's other addresses.

A page is often known by several addresses: redirects and canonical links lead
from one to another.  Addresses that are linked so form a component, found by
distributed connected components.  A blocked address blocks all of its
component that no rule judges, unless the component also holds an explicitly
allowed address.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.llm.common import stored
from hearth.llm.components import connected


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (
    Rule("com", "/", "allow"),
    Rule("example.com", "/en/", "block"),
    Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"),
    Rule("net", "/fr/", "block"),
)

# Parameters that say how a visitor came, and don't change the page.
TRACKING = r"(?i)^(utm_[^=]*|gclid|dclid|fbclid|msclkid|yclid|igshid|mc_cid|mc_eid|_ga|phpsessid|jsessionid)(=|$)"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark, hash or the end; A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matched_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    Rules are configuration, a few hundred at most: they become one expression.
    """
    out = F.lit(None).cast("struct<rule:string,verdict:string>")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r)):
        fits = ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path)
        out = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(out)
    return out


def address(url: Column) -> Column:
    """One spelling of an address: no scheme, ``www.``, fragment, index page, ``.html`` or last slash.

    Parameters tell pages apart, so they stay, in alphabetical order, but for
    those that only track visitors.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda p: (p != "") & ~p.rlike(TRACKING)))
    return F.concat(F.regexp_replace(url_host(url), r"^www\.", ""), F.regexp_replace(url_path(url), r"(?:/index)?(?:\.html?)?/*$", ""),
                    F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise(""))


def page_links(html: Column) -> Column:
    """Targets of the canonical links and redirects that a page declares, as they are written."""
    tags = F.filter(F.regexp_extract_all(html, F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)")), lambda t: t.rlike(
        r"(?i)\brel\s*=\s*[\"']?canonical\b|\bhttp-equiv\s*=\s*[\"']?refresh\b|\bproperty\s*=\s*[\"']?og:url\b"))
    return F.transform(tags, lambda t: F.trim(F.regexp_replace(F.regexp_extract(
        t, r"(?i)(?:\bhref\s*=\s*[\"']?|\burl\s*=\s*'?|\bcontent\s*=\s*[\"']?(?=https?:))([^\"'>\s]+)", 1), "&amp;", "&")))


def resolved(target: Column, base: Column) -> Column:
    """The absolute URL that ``target`` means on a page at ``base``; null if it is empty or no address of a page."""
    root = lambda url: F.regexp_extract(url, r"(?s)^(.*?://[^/?#]*)", 1)
    folder = F.regexp_extract(url_path(base), r"(?s)^(.*/)", 1)
    whole = (
        F.when(target == "", None).when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(target.startswith("/"), F.concat(root(base), target))
        .when(target.rlike("^[?#]"), F.concat(root(base), url_path(base), target))
        .otherwise(F.concat(root(base), F.when(folder == "", "/").otherwise(folder), target))
    )
    # "." stays in a folder and ".." leaves it; at the end, both name the folder itself.
    steps = F.split(F.regexp_replace(url_path(whole), r"(?<=/\.|/\.\.)$", "/"), "/")
    steps = F.slice(steps, 2, F.size(steps))
    path = F.aggregate(steps, F.array().cast("array<string>"), lambda done, s: F.when(s == ".", done).when(
        s == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).otherwise(F.concat(done, F.array(s))))
    return F.when(url_path(whole).rlike(r"/\.\.?(/|$)"), F.concat(root(whole), F.lit("/"), F.array_join(path, "/"))).otherwise(whole)


def judge_pages(pages: DataFrame, rules=RULES, redirects: DataFrame | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict`` for every row of ``pages (page_id, url, html)``.

    ``redirects (from_url, to_url)`` adds redirects seen while crawling.  A
    page that no rule fits is blocked if its component, or another page with
    the same address, is; else it is allowed.  Null URLs and URLs without
    ``://`` have empty host and path and are allowed.
    """
    seen = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("node"))
    seen = seen.withColumn("hit", matched_rule(F.col("host"), F.col("path"), rules))
    declared = pages.where("url is not null and html is not null").select(
        F.col("url").alias("from_url"), F.regexp_extract("html", r"(?i)<base\b[^>]*\bhref\s*=\s*[\"']?([^\"'>\s]+)", 1).alias("base"),
        F.explode(page_links(F.col("html"))).alias("to_url"))
    declared = declared.withColumn("base", F.coalesce(resolved(F.col("base"), F.col("from_url")), "from_url"))
    links = declared if redirects is None else declared.union(redirects.select("from_url", F.col("from_url").alias("base"), "to_url"))
    links = links.select("from_url", resolved(F.col("to_url"), F.col("base")).alias("to_url")).where("to_url is not null")
    links = stored(links.withColumns({"a": address(F.col("from_url")), "b": address(F.col("to_url"))}).where("a <> '' and b <> ''"), "url-links")
    groups = connected(links)
    # Addresses that links lead to can be judged by rules without being pages here.
    ends = links.select(F.explode(F.array("from_url", "to_url")).alias("url")).distinct().select(
        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"), address(F.col("url")).alias("node"))
    ends = ends.select("node", matched_rule(F.col("host"), F.col("path"), rules).alias("hit"))
    judged = seen.select("node", "hit").union(ends).where("hit is not null and node <> ''").select("node", "hit.verdict").distinct()
    blocked = (
        judged.join(groups, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
        .agg(F.max(F.col("verdict") == "block").alias("blocks"), F.max(F.col("verdict") == "allow").alias("allows"))
        .where("blocks and not allows")
    )
    members = blocked.join(groups, "component", "left").select(F.explode(F.array_distinct(F.array_compact(F.array("component", "node")))).alias("node"))
    free = seen.where("hit is null").join(members.distinct().withColumn("caught", F.lit(True)), "node", "left")
    by_rule = seen.where("hit is not null").select("page_id", "host", "path", "hit.rule", "hit.verdict")
    return by_rule.union(free.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                                     F.when(F.col("caught"), "block").otherwise("allow").alias("verdict")))
