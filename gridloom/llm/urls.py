"""URL parsing and normalization, and extraction of the aliases declared in a page's HTML."""

import html
import re
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridloom.llm.frames import add_columns
from gridloom.sources.scratch import store

URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Tracking query parameters, which do not affect page content.
TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|fbclid|gclid|msclkid)(=|$)"
# Comments and scripts are matched only to skip them; group 1 captures a candidate alias tag.
ALIAS_TAG_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)"
    r"|((?:link|meta)\s(?=[^<>]*(?:canonical|refresh))[^<>]*)>)"
)
# Fast path for typical canonical links: `rel` and `href` in either order, with an absolute target
# that needs no cleanup and contains no HTML entity other than &amp;.
CANONICAL_LINK_PATTERN = (
    r"""(?i)\Alink(?=.*\srel=["']canonical["'])(?:\s+rel=(?:"canonical"|'canonical'))?"""
    r"""\s+href=(["'])(https?://[\w.:-]++(?:[/?](?:[\w./?=%+~,:@!-]++|&amp;)*+)?)\1"""
    r"""(?:\s+rel=(?:"canonical"|'canonical'))?\s*/?\z"""
)
ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])([\w-]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S+))"""
)
REFRESH_PATTERN = re.compile(r"""(?i)\s*[\d.]+\s*[;,]\s*(?:url\s*=\s*)?['"]?([^'"]+)""")


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.coalesce(F.regexp_extract(url, URL_PARTS_PATTERN, group_index), F.lit(""))


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first `://` to `/`, `?` or `#`; empty if none."""
    return F.translate(_extract_url_part(url, 1), UPPER_CASE, UPPER_CASE.lower())


def extract_path(url: Column) -> Column:
    """Return the path, from the host to `?` or `#`; empty if the URL is null or has no `://`."""
    return _extract_url_part(url, 2)


def canonical_url_digest(url: Column) -> Column:
    """Return the SHA-256 digest of the normalized URL, or null if the URL has no host.

    Normalization ignores the scheme, default ports, the fragment, tracking parameters and the order
    of the remaining query parameters.
    """
    query_params = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(TRACKING_PARAM_PATTERN),
    )
    normalized_url = F.concat_ws(
        " ",
        F.regexp_replace(extract_host(url), r":(80|443)\z", ""),
        F.greatest(extract_path(url), F.lit("/")),
        F.array_join(F.sort_array(query_params), "&"),
    )
    return F.when(extract_host(url) != "", F.unhex(F.sha2(normalized_url, 256)))


def _resolve_target_url(base_url: str, tag: str) -> str | None:
    """Return the absolute target URL of a canonical link or meta refresh tag, or None."""
    attrs = {
        name.lower(): html.unescape("".join(groups))
        for name, *groups in ATTRIBUTE_PATTERN.findall(tag)
    }
    target = None
    if "canonical" in attrs.get("rel", "").lower().split():
        target = attrs.get("href")
    elif attrs.get("http-equiv", "").lower() == "refresh":
        target = (match := REFRESH_PATTERN.match(attrs.get("content", ""))) and match[1]
    try:
        return urljoin(base_url, target.strip()) if target else None
    except ValueError:
        return None


def extract_aliases(pages: DataFrame) -> DataFrame:
    """Return (`url`, `target`) edges for the canonical links and meta refresh redirects in `html`.

    Pages are scanned once in the JVM, which also parses tags matching `CANONICAL_LINK_PATTERN`.
    Only the remaining tags are sent to Python to be resolved.
    """

    def resolve_targets(url_tag_pairs: pa.ListArray) -> list[pa.Array]:
        return [
            pa.array(
                [
                    _resolve_target_url(url, tag)
                    for url, tag in url_tag_pairs.to_pylist()
                ],
                pa.string(),
            )
        ]

    tags = F.array_remove(F.regexp_extract_all("html", F.lit(ALIAS_TAG_PATTERN), 1), "")
    page_tags = pages.filter("url IS NOT NULL").select(
        "url", F.explode(tags).alias("tag")
    )
    fast_path_target = F.replace(
        F.regexp_extract("tag", CANONICAL_LINK_PATTERN, 2), F.lit("&amp;"), F.lit("&")
    )
    is_unresolved = F.col("target") == ""
    alias_tags = store(
        page_tags.withColumn("target", fast_path_target),
        "alias-tags",
        n_open=F.count_if(is_unresolved),
    )
    edges = alias_tags.rows.filter(~is_unresolved)
    if alias_tags.measures["n_open"]:
        url_and_tag = F.array(F.make_valid_utf8("url"), "tag")
        resolved = add_columns(
            alias_tags.rows.filter(is_unresolved),
            url_and_tag,
            "target STRING",
            resolve_targets,
        )
        edges = edges.unionByName(resolved.dropna())
    return edges.drop("tag")
