import random
from urllib.parse import urlsplit

import pytest

from gridloom.llm.inputs import SCHEMAS, read_table
from gridloom.llm.queries import URL_RULES, url_verdicts
from gridloom.llm.url_filter import filter_urls, create_rule_table
from gridloom.llm.urls import extract_aliases
from tests.helpers import sort_rows, get_physical_plan, rows
from tests.llm import brute_force
from tests.llm.made_up import make_df, with_conflicting_columns

# All URLs and pages in this file are synthetic test data.
SCHEMA = SCHEMAS["pages"]


def find_longest_matching_rule(url):
    """Return the longest matching rule and its verdict, or (None, None) if no rule matches."""
    parts, matches = urlsplit(url), []
    for verdict, rule in URL_RULES:
        domain, _, prefix = rule.partition("/")
        if f".{parts.hostname}".endswith(f".{domain}") and parts.path.startswith(
            f"/{prefix}"
        ):
            matches.append((len(rule), rule, verdict))
    return max(matches, default=(0, None, None))[1:]


def test_url_verdicts_match_reference_on_sample_data(spark, sample_dir):
    expected = []
    for page_id, url in rows(read_table(spark, sample_dir, "pages"), "page_id", "url"):
        (rule, verdict), parts = find_longest_matching_rule(url), urlsplit(url)
        expected.append((page_id, parts.hostname, parts.path, rule, verdict or "allow"))
    assert rows(url_verdicts(spark, sample_dir).drop("decided_by")) == sort_rows(
        expected
    )


def test_verdicts_propagate_to_aliases_and_explicit_allow_takes_precedence(
    spark, either_plan
):
    rng = random.Random(1)
    url_prefixes = ["example.net/x"] * 12 + ["example.com/de"] * 2 + ["example.org/fr"]
    urls = [f"http://{rng.choice(url_prefixes)}/{page_id}" for page_id in range(200)]
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(95)]
    component_ids = brute_force.components(range(200), links)
    pages, expected = [], []
    for page_id, url in enumerate(urls[:150]):
        targets = (
            urls[dst].replace("http:", "https:") for src, dst in links if src == page_id
        )
        tags = (
            f'<link rel="canonical" href="{target}?utm_source=x#top">'
            for target in targets
        )
        pages.append((page_id, url, "".join(tags)))
        alias_verdicts = {
            find_longest_matching_rule(urls[n])[1]
            for n in component_ids
            if component_ids[n] == component_ids[page_id]
        }
        candidates = [
            (find_longest_matching_rule(url)[1], "rule"),
            (min(alias_verdicts - {None}, default=None), "alias"),
        ]
        expected.append(
            (page_id, *next((c for c in candidates if c[0]), ("allow", "default")))
        )
    assert len({row[1:] for row in expected}) == 5
    redirects = [(urls[src], urls[dst]) for src, dst in links if src >= 150] + [
        (None, urls[0]),
        ("a", "b"),
    ]
    redirects = make_df(spark, redirects, "url STRING, target STRING")
    result = filter_urls(
        make_df(spark, pages, SCHEMA), create_rule_table(spark, URL_RULES), redirects
    )
    assert rows(result, "page_id", "verdict", "decided_by") == sort_rows(expected)


def test_extracts_aliases_from_canonical_and_meta_refresh_tags(spark):
    html = f"""{"<p>text</p>" * 50_000}
        <LINK href='../up?a=1&amp;b=2' REL='Canonical'> <link rel=canonical href=//example.org/x>
        <meta content="0; URL='/moved'" http-equiv="Refresh">
        <meta http-equiv="refresh" content="5">
        <link rel="stylesheet" href="canonical.css"> <link rel="canonical" href="http://[broken">
        <!-- <link rel="canonical" href="/old"> -->
        <script>"<link rel=canonical href=/js>"</script>"""
    pages = make_df(
        spark, [(1, "https://example.net/a/b/c", html), (2, None, html)], SCHEMA
    )
    targets = ["example.net/a/up?a=1&b=2", "example.net/moved", "example.org/x"]
    assert rows(extract_aliases(pages), "target") == [
        (f"https://{target}",) for target in targets
    ]


def test_simple_canonical_links_use_native_path_and_match_python_fallback(spark):
    long_query = "?" + "a=1&amp;" * 20_000 + "b=2"
    tags = [
        'rel="canonical" href="https://example.org/a/b.html?x=1&amp;y=%20"',
        "HREF='http://Example.org:8080' REL='Canonical' /",
        f'href="https://example.org/{long_query}"  rel="canonical"',
    ]

    def build_aliases_df(extra_attrs):
        data = [
            (n, f"x://example.net/{n}", f"<link {extra_attrs}{tag}>")
            for n, tag in enumerate(tags)
        ]
        return extract_aliases(make_df(spark, data, SCHEMA))

    native_df = build_aliases_df("")
    fallback_df = build_aliases_df("id=1 ")
    assert len(rows(native_df)) == len(tags) and rows(native_df) == rows(fallback_df)
    assert "Arrow" not in get_physical_plan(native_df) and "Arrow" in get_physical_plan(
        fallback_df
    )
    unrelated_pages = [
        (1, "x://example.net/", '<link href="https://example.org/canonical">')
    ]
    assert rows(extract_aliases(make_df(spark, unrelated_pages, SCHEMA))) == []


def test_handles_edge_case_urls_and_tied_rules(spark):
    cases = {
        None: ("", "", None, "block"),
        "example.org/es/": ("", "", None, "block"),
        "x://A.Example.ORG/en/12?://b#c": (
            "a.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "x://example.org?/es/": ("example.org", "", None, "block"),
        "x://example.com:80/fr/": ("example.com:80", "/fr/", None, "block"),
        "x://É.com/de/a\nb": ("É.com", "/de/a\nb", "com/de/", "allow"),
        "x://" + "a." * 50_000 + "org/": ("a." * 50_000 + "org", "/", "org/", "allow"),
    }
    data = [(page_id, url, None) for page_id, url in enumerate(cases)] * 2 + [
        (None, "x://org/", "")
    ]
    pages = with_conflicting_columns(
        make_df(spark, data, SCHEMA), "host", "rule", "target"
    )
    rules = create_rule_table(
        spark, [*URL_RULES, ("allow", "com/de/"), (None, "org/e"), ("block", None)]
    )
    result = filter_urls(pages, rules, default="block").drop("decided_by")
    assert rows(result) == [
        (page_id, *row) for page_id, row in enumerate(cases.values())
    ]


def test_accepts_empty_tables_and_rejects_unknown_verdicts(spark):
    assert (
        rows(filter_urls(make_df(spark, [], SCHEMA), create_rule_table(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="verdict"):
        filter_urls(
            make_df(spark, [], SCHEMA), create_rule_table(spark, [("deny", "org/")])
        )
