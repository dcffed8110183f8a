"""URL allow and block rules whose block decisions follow redirects and canonical links.

Addresses that lead to the same page form a component of the graph of redirects
and canonical links. A blocked address blocks every address of its component,
except those that a rule of their own allows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.storage import stored
from quayside.operators.components import connected_components

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:"
CANONICAL = r"""(?is)<link\s[^>]*\brel\s*=\s*["']?canonical\b[^>]*>"""
REFRESH = r"""(?is)<meta\s[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>"""


def url_host(url: Column) -> Column:
    """Lower-cased host with any port; empty for a NULL url or one without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Path without query and fragment; empty for a NULL url or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def alias_key(url: Column) -> Column:
    """An address without scheme, fragment, ``www.`` or ``m.``, closing slash or ``.html``.

    Sites redirect between these spellings, so they name one node of the graph.
    """
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/|/index\.html?|\.html?)$", "")
    return F.concat(host, path)


def page_key(url: Column) -> Column:
    """The alias key with ``?`` and the query, which may name the page: a link of ``item?id=1`` says nothing of ``item?id=2``."""
    return F.concat(alias_key(url), F.lit("?"), F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1))


def resolved(target: Column, url: Column) -> Column:
    """The full address of a link's ``target`` on the page ``url``, as browsers resolve it."""
    origin = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.concat(origin, F.coalesce(F.nullif(F.regexp_replace(url_path(url), r"[^/]*$", ""), F.lit("")), F.lit("/")))
    full = (
        F.when(target.rlike(SCHEME), target)
        .when(target.startswith("//"), F.concat(F.regexp_extract(url, SCHEME, 0), target))
        .when(target.startswith("/"), F.concat(origin, target))
        .when(target.startswith("?"), F.concat(origin, url_path(url), target))
        .when(target.startswith("#") | (target == ""), url)
        .otherwise(F.concat(folder, target))
    )
    steps = F.reduce(
        F.split(url_path(full), "/"), F.array().cast("array<string>"),
        lambda kept, step: F.when(step == "..", F.slice(kept, 1, F.greatest(F.size(kept) - 1, F.lit(1))))
        .when(step == ".", kept).otherwise(F.array_append(kept, step)),
    )
    return F.concat(F.regexp_extract(full, r"(?s)^.*?://[^/?#]*", 0), F.array_join(steps, "/"), F.regexp_extract(full, r"(?s)[?#].*$", 0))


def page_links(pages: DataFrame) -> DataFrame:
    """``(url, target)`` from the canonical links and immediate redirects that pages declare, as written there."""
    tags = [
        (CANONICAL, r"""(?is)\bhref\s*=\s*["']?([^"'\s>]+)""", "canonical"),
        (REFRESH, r"""(?is)\burl\s*=\s*["']?([^"'\s>]+)""", "http-equiv"),
    ]
    found = [
        pages.where(F.lower("html").contains(marker)).select(
            "url", F.replace(F.regexp_extract(F.regexp_extract("html", tag, 0), address, 1), F.lit("&amp;"), F.lit("&")).alias("target")
        )
        for tag, address, marker in tags
    ]
    return reduce(DataFrame.union, found).where(F.col("url").isNotNull() & (F.col("target") != ""))


def match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add each url's longest fitting ``rule`` and its ``decision`` (both NULL if none fits).

    ``urls`` has distinct ``url``, with ``host`` and ``path``. A rule
    (``rule_host``, ``rule_path``, ``decision``) fits its host and all subdomains
    below its path; of rules equally long, the one with the longer host wins.
    """
    labels = F.split("host", r"\.")
    depth = rules.agg(F.max(F.size(F.split("rule_host", r"\.")))).first()[0] or 0
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(depth, 1)))),
        lambda n: F.array_join(F.slice(labels, -n, n), "."),
    )
    best = (
        urls.select("url", "path", F.explode(parents).alias("rule_host"))
        .join(rules, "rule_host")
        .where(F.col("path").startswith(F.col("rule_path")))
        .groupBy("url")
        .agg(F.max(F.struct(
            F.length(F.concat("rule_host", "rule_path")).alias("length"), F.length("rule_host").alias("host_length"),
            F.concat("rule_host", "rule_path").alias("rule"), "decision",
        )).alias("best"))
    )
    return urls.join(best, "url", "left").select(*urls.columns, "best.rule", "best.decision")


def judge_pages(pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages`` (page_id, url, html).

    ``rules`` has columns rule_host, rule_path and decision (``allow`` or
    ``block``); ``redirects`` may add observed ``(url, target)`` redirects to the
    links found in the pages. A url's own rule decides first, so an explicit allow
    is never overturned by an alias. A url without a rule is blocked if another
    spelling of it is, or if links tie it to a blocked address, listed or not; else it
    is allowed, as is a missing url. Spellings may differ in their query, but links tie only
    the query they name. Repeated pages are judged alike.
    """
    address = F.coalesce("url", F.lit(""))
    listed = pages.select("page_id", address.alias("url"))
    links = stored(page_links(pages), "page_links")
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = links.withColumn("target", resolved(F.col("target"), F.col("url"))).where(
        (alias_key(F.col("url")) != "") & F.col("target").rlike(SCHEME + "//")
    )
    urls = listed.select("url").union(links.select("target")).distinct().select(
        "url", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
        alias_key(F.col("url")).alias("node"), page_key(F.col("url")).alias("page"),
    )
    judged = match_rules(urls, rules)
    spelt = judged.where((F.col("decision") == "block") & (F.col("node") != "")).select("node", F.lit("block").alias("spelt")).distinct()
    tied = links.select(page_key(F.col("url")).alias("page"), page_key(F.col("target")).alias("target"))
    groups = connected_components(tied, "page", "target").withColumnRenamed("node", "page")
    linked = groups.union(groups.select("component", "component")).distinct()
    decided = judged.join(spelt, "node", "left").withColumn("decided", F.coalesce("decision", "spelt")).join(linked, "page", "left")
    blocked = decided.where((F.col("decided") == "block") & F.col("component").isNotNull()).select(
        "component", F.lit("block").alias("propagated")
    ).distinct()
    # An address without links stands for itself, so that such addresses don't all meet in one task.
    verdicts = decided.withColumn("component", F.coalesce("component", "page")).join(blocked, "component", "left").select(
        "url", "host", "path", "rule", F.coalesce("decided", "propagated", F.lit("allow")).alias("verdict")
    )
    return listed.join(verdicts, "url").select("page_id", "host", "path", "rule", "verdict")
