"""URL allow and block rules that propagate to a page's aliases.

A blocked page is often served under other addresses too: mirrors, short links, old domains. Redirects and canonical
links connect these addresses, and each connected component is treated as one page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civiclean.llm.columns import text_or_empty, unwrap_row, wrap_row
from civiclean.llm.web import ascii_lower, normalize_url, url_host, url_path
from civiclean.operators.components import label_components
from civiclean.operators.joins import lookup_join
from civiclean.workspace import materialize

ALLOW = "allow"
BLOCK = "block"
RULE_SCHEMA = "action string, host string, path string"


def _with_matching_rule(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the best-matching ``rule`` and ``action`` for each ``host`` and ``path``, or nulls if no rule matches.

    Every step is an equi-join, so this scales to any number of rules: join on the host's domain suffixes to get the
    rules' path lengths, then join on the path prefixes of those lengths to get the rules.
    """
    rules = rules.filter(
        F.col("action").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        "action",
        ascii_lower("host").alias("domain"),
        text_or_empty("path").alias("prefix"),
    )
    max_labels = rules.agg(F.max(F.size(F.split("domain", r"\.")))).first()[0] or 1
    domains = F.array_distinct(
        F.array(*[F.substring_index("host", ".", -n) for n in range(1, max_labels + 1)])
    )
    prefix_lengths = rules.select(
        "domain", F.length("prefix").alias("length")
    ).distinct()
    by_domain = urls.select("host", "path", F.explode(domains).alias("domain"))
    probes = lookup_join(by_domain, prefix_lengths, ["domain"], "inner")
    matches = lookup_join(
        probes.withColumn("prefix", F.left("path", "length")),
        rules,
        ["domain", "prefix"],
        "inner",
    )
    rule = F.concat("domain", "prefix")
    priority = F.struct(
        F.length(rule), F.col("action") == ALLOW, rule.alias("rule"), "action"
    )
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    return lookup_join(
        urls,
        best_matches.select("host", "path", "best.rule", "best.action"),
        ["host", "path"],
    )


def find_blocked_aliases(links: DataFrame, rules: DataFrame) -> DataFrame:
    """Return each ``address`` in a blocked component, with the blocking rule in ``blocked_by``.

    A component is blocked if it has a blocked member and no explicitly allowed one. Link endpoints don't need to have
    been crawled: a redirect to a blocked site blocks its origin either way.
    """
    endpoints = [normalize_url(name).alias(name) for name in ("url", "target")]
    edges = materialize(links.select(*endpoints).filter("url <> target").distinct())
    addresses = edges.select(
        F.explode(F.array("url", "target")).alias("address")
    ).distinct()
    urls = addresses.withColumns(
        {"host": url_host("address"), "path": url_path("address")}
    )
    members = materialize(
        label_components(_with_matching_rule(urls, rules), "address", edges)
    )
    blocked = (
        members.groupBy("component")
        .agg(
            F.min("rule").alias("blocked_by"),
            F.bool_and(F.col("action") == BLOCK).alias("blocked"),
        )
        .filter("blocked")
    )
    return lookup_join(members, blocked, ["component"], "inner").select(
        "address", "blocked_by"
    )


def apply_url_rules(pages: DataFrame, rules: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``inherited_rule`` for each ``url``.

    ``rules`` has ``RULE_SCHEMA``. A rule matches URLs on its host or any subdomain by path prefix. The longest match
    takes precedence, with allow winning ties; incomplete rules are ignored. ``links`` has a ``url`` and a ``target``
    for each redirect or canonical link, from ``web.extract_alias_links`` or a crawler's log.

    A direct match always determines the verdict. An unmatched URL is blocked if an alias is blocked and none is
    explicitly allowed, with the rule recorded in ``inherited_rule``; otherwise it is allowed. A null URL or one without
    ``://`` has an empty host and path, no aliases, and is allowed. All rows are preserved, including duplicates, and
    existing columns with these five names are overwritten. This shuffles the rows, so drop the HTML first.
    """
    urls = wrap_row(
        pages, host=url_host("url"), path=url_path("url"), address=normalize_url("url")
    )
    joined = lookup_join(
        _with_matching_rule(urls, rules),
        materialize(find_blocked_aliases(links, rules)),
        ["address"],
    )
    inherited = F.when(F.isnull("rule"), F.col("blocked_by"))
    verdict = F.coalesce("action", F.when(inherited.isNotNull(), BLOCK), F.lit(ALLOW))
    return unwrap_row(
        joined,
        host="host",
        path="path",
        rule="rule",
        verdict=verdict,
        inherited_rule=inherited,
    )
