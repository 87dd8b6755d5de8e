"""URL filters whose decisions reach every address of a page.

Rules name a host and the start of a path and fit the host's subdomains too; the
longest fitting rule decides.  Pages without a rule of their own follow their
aliases: addresses that lead to one page through redirects or canonical links form
a connected component, and a block of one of them blocks the others, unless a rule
allows one explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martworks.llm.tables import read_pages
from martworks.operators.components import connected_components
from martworks.operators.skew import salted_join
from martworks.session import stored

ALLOW, BLOCK = "allow", "block"
# (verdict, host, start of the path)
RULES = [(ALLOW, "com", "/"), (BLOCK, "example.com", "/en/"), (ALLOW, "www.example.com", "/en/"),
         (BLOCK, "net", "/es/"), (BLOCK, "net", "/fr/")]
# Where a page names another address for itself.
ALIAS_LINKS = [r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""",
               r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)"""]


def _group(text: Column, pattern: str) -> Column:
    return F.coalesce(F.regexp_extract(text, pattern, 1), F.lit(""))


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://``."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(_group(url, r"(?s)^.*?://([^/?#]*)"), upper, upper.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return _group(url, r"(?s)^.*?://[^/?#]*([^?#]*)")


def address(url: Column) -> Column:
    """Host, path without a closing slash, and query: what ``http`` and ``https`` addresses that redirect to each other share."""
    query = _group(url, r"(?s)^.*?://[^?#]*(\?[^#]+)")
    return F.concat(url_host(url), F.regexp_replace(url_path(url), "/+$", ""), query)


def link_target(link: Column, host: Column, path: Column) -> Column:
    """The URL that ``link`` names on the page at ``host`` and ``path``: absolute, or relative to the host or the page's folder."""
    link = F.regexp_replace(link, "(?i)&(amp|#38|#x26);", "&")
    own, rest = _group(link, r"(?s)^([^?#]*)"), _group(link, r"(?s)^[^?#]*(.*)$")
    folder = F.regexp_replace(path, "[^/]*$", "")
    whole = F.when(own == "", path).when(own.startswith("/"), own).otherwise(F.concat(folder, own))
    steps = F.aggregate(F.split(F.regexp_replace(whole, "^/", ""), "/"), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, F.lit(1), F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(
        F.concat(done, F.array(step))))
    return F.when(link == "", link).when(link.startswith("//"), F.concat(F.lit("http:"), link)).when(
        link.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), link).otherwise(F.concat(F.lit("http://"), host, F.lit("/"), F.array_join(steps, "/"), rest))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits; null if none does."""
    tests = []
    for verdict, rule_host, start in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(start)
        tests.append(F.when(fits, F.struct(F.lit(rule_host + start).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*tests) if tests else F.lit(None).cast("struct<rule:string,verdict:string>")


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """Judge every row of ``pages`` (``page_id``, ``url``, ``html``): ``host``, ``path``, ``rule`` and ``verdict``.

    Besides the links in ``html``, ``redirects`` may list pairs of URLs
    (``source``, ``target``).  A page with neither a rule nor an alias that has
    one is allowed, and so is one whose URL is null or has no ``://``.
    """
    url = F.col("url")
    judged = pages.select("page_id", url_host(url).alias("host"), url_path(url).alias("path"), address(url).alias("address"),
                          F.array(*[_group(F.col("html"), p) for p in ALIAS_LINKS]).alias("links"))
    rows = stored(judged.withColumn("found", fitting_rule(F.col("host"), F.col("path"), rules)), "judged-pages")
    target = link_target(F.col("link"), F.col("host"), F.col("path"))
    edges = (rows.filter("host != ''").select("host", "path", "address", F.explode("links").alias("link"))
             .select("address", address(target).alias("other")))
    if redirects is not None:
        edges = edges.unionByName(redirects.select(address(F.col("source")).alias("address"),
                                                   address(F.col("target")).alias("other")))
    edges = edges.filter("address != '' AND other != '' AND address != other")
    groups = connected_components(edges, "address", "other").select(
        F.col("node").alias("address"), F.col("component"))
    placed = salted_join(rows.drop("links"), groups, ["address"], "left").withColumn(
        "component", F.coalesce("component", "address"))
    known = placed.filter("found IS NOT NULL AND address != ''").groupBy("component").agg(
        F.min("found.verdict").alias("inherited"))       # "allow" sorts before "block"
    return salted_join(placed, known, ["component"], "left", spread=["page_id"]).select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"),
        F.coalesce("found.verdict", "inherited", F.lit(ALLOW)).alias("verdict"))


def judged_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page with the rule that fits its URL and the verdict on it."""
    return filter_urls(read_pages(spark, source_dir), RULES)
