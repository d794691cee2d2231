"""Allow or block pages by URL rules, and propagate the verdicts to their aliases.

Redirects and canonical links make URLs equivalent. Their connected components are computed once,
and each component's matched rules are aggregated to one verdict before joining back to its members.
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridloom.llm.components import connected_components
from gridloom.llm.frames import join_skewed, deduplicate_by_id
from gridloom.llm.urls import (
    canonical_url_digest,
    extract_aliases,
    extract_host,
    extract_path,
)
from gridloom.sources.scratch import ScratchScope, Stored, store

ALLOW, BLOCK = "allow", "block"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a rules DataFrame from pairs such as `("block", "example.org/ads/")`."""
    rows = [{"verdict": verdict, "rule": rule} for verdict, rule in rules]
    schema = pa.schema({"verdict": pa.string(), "rule": pa.string()})
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def _parse_rules(rules: DataFrame) -> Stored:
    rule_url = F.concat(F.lit("://"), "rule")
    parsed = rules.dropna(subset=["verdict", "rule"]).select(
        extract_host(rule_url).alias("domain"),
        extract_path(rule_url).alias("prefix"),
        "verdict",
    )
    table = store(
        parsed.filter("domain != ''"),
        "url-rules",
        unknown=F.count_if(~F.col("verdict").isin(ALLOW, BLOCK)),
        depth=F.max(F.size(F.split("domain", r"\."))),
    )
    if table.measures["unknown"]:
        raise ValueError(f"the verdict of a rule must be {ALLOW!r} or {BLOCK!r}")
    return table


def _match_rules(urls: DataFrame, rules: Stored) -> DataFrame:
    """Return the distinct `urls`, each with its longest matching `rule` and that rule's verdict."""
    depths_expr = f"sequence(1, {rules.measures['depth'] or 1})"
    domains_expr = f"explode(array_distinct(transform({depths_expr}, n -> substring_index(host, '.', -n))))"
    url_domains = urls.selectExpr("*", f"{domains_expr} AS domain")
    matches = join_skewed(url_domains, rules, "domain", "page_id, address")
    matches = matches.filter("startswith(path, prefix)").selectExpr(
        "*", "domain || prefix AS rule"
    )
    priority_expr = f"struct(length(rule), verdict = '{ALLOW}', rule, verdict)"
    matches = matches.selectExpr(*urls.columns, f"{priority_expr} AS fit")
    grouped = urls.unionByName(matches, allowMissingColumns=True).groupBy(urls.columns)
    return grouped.agg(F.max("fit").alias("fit")).select(
        *urls.columns, "fit.rule", "fit.verdict"
    )


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    redirects: DataFrame | None = None,
    default: str = ALLOW,
) -> DataFrame:
    """Allow or block `pages` (`page_id`, `url`, `html`) by `rules` (`verdict`, `rule`) and aliases.

    A rule is a host plus a path prefix, and matches that host and its subdomains. The longest
    matching rule wins, and allow rules win ties. A page with no matching rule inherits from its
    aliases: it is allowed if any alias is explicitly allowed, otherwise blocked if any is blocked,
    and otherwise gets `default`. Aliases are URLs, crawled or not, that are transitively connected
    by canonical links, meta refresh tags or `redirects` (`url`, `target`).

    Returns `page_id`, `host`, `path`, `rule` (null if none matches), `verdict` and `decided_by`
    ("rule", "alias" or "default"). A null URL, or one without `://`, has an empty host and path, no
    rule and no aliases. Rules and redirects containing a null are ignored, as are extra columns.
    Rows with a null id are dropped, and the rest are deduplicated by id, keeping the greatest URL.
    Empty input returns an empty DataFrame.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}")
    pages = deduplicate_by_id(pages.select("page_id", "url", "html"), "page_id", "url")
    edges = extract_aliases(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    url, target = F.col("url"), F.col("target")
    with ScratchScope(pages.sparkSession) as scope:
        edges = store(edges, "aliases").rows
        edge_urls = edges.select(F.explode(F.array(url, target)).alias("url"))
        urls = pages.drop("html").unionByName(edge_urls, allowMissingColumns=True)
        urls = urls.select(
            "page_id", extract_host(url), extract_path(url), canonical_url_digest(url)
        )
        urls = store(urls.toDF("page_id", "host", "path", "address"), "urls").rows
        url_matches = store(_match_rules(urls, _parse_rules(rules)), "ruled-urls").rows

        digest_edges = edges.select(
            canonical_url_digest(url).alias("a"),
            canonical_url_digest(target).alias("b"),
        )
        url_matches = url_matches.withColumnRenamed("address", "node")
        members = join_skewed(
            url_matches, connected_components(digest_edges), "node", "page_id", "left"
        )
        members = members.withColumn("component", F.coalesce("component", "node"))
        any_allowed = F.bool_or(F.col("verdict") == ALLOW).alias("allowed")
        component_verdicts = store(
            members.dropna(subset="rule").groupBy("component").agg(any_allowed),
            "decided",
        )

        inherited_expr = (
            f"CASE allowed WHEN true THEN '{ALLOW}' WHEN false THEN '{BLOCK}' END"
        )
        crawled = members.filter("page_id IS NOT NULL")
        page_verdicts = join_skewed(
            crawled, component_verdicts, "component", "page_id", "left"
        ).selectExpr(
            "page_id",
            "host",
            "path",
            "rule",
            f"coalesce(verdict, {inherited_expr}, '{default}') AS verdict",
            "nvl2(rule, 'rule', nvl2(allowed, 'alias', 'default')) AS decided_by",
        )
        return scope.keep(store(page_verdicts, "url-verdicts")).rows
