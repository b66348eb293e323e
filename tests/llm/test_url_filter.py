"""Tests for URL rule matching and propagation to aliases. All sites and pages are synthetic."""

import pytest

from postlens.llm import queries
from postlens.llm.url_filter import classify_pages, match_rules
from postlens.llm.urls import extract_alias_links
from tests.llm.samples import with_clashing_columns
from tests.support import assert_matches_sql, sort_nulls_first, rows

RULES = [
    ("block", "Bad.test", None),
    ("allow", "bad.test", "/press/"),
    ("allow", "good.test", "/"),
    ("block", "tie.test", "/"),
    ("allow", "tie.test", "/"),
    ("block", None, "/"),
]


def make_rules_df(spark, rules=RULES):
    return spark.createDataFrame(rules, "action string, host string, path string")


def make_pages_df(spark, pages):
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    return with_clashing_columns(df)


def canonical_link_tag(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_matches_longest_rule_for_host_or_parent_domain(spark):
    expected = [
        ("http://WWW.BAD.test", "www.bad.test", "", "bad.test", "block"),
        (
            "x://a.bad.test/press/1?q=/a#b",
            "a.bad.test",
            "/press/1",
            "bad.test/press/",
            "allow",
        ),
        ("http://bad.test/Press/", "bad.test", "/Press/", "bad.test", "block"),
        ("http://notbad.test/?u=http://bad.test/", "notbad.test", "/", None, None),
        ("http://tie.test/", "tie.test", "/", "tie.test/", "allow"),
        ("http://good.test#/x", "good.test", "", None, None),
        ("http://É.test/\n", "É.test", "/\n", None, None),
        ("bad.test/a", "", "", None, None),
        (None, "", "", None, None),
    ]
    urls_df = spark.createDataFrame([row[:1] for row in expected], "url string")
    result_df = match_rules(urls_df, make_rules_df(spark)).select(
        "url", "host", "path", "rule", "action"
    )
    assert rows(result_df) == sort_nulls_first(expected)
    with pytest.raises(Exception, match="unknown action"):
        match_rules(urls_df, make_rules_df(spark, [("deny", "a.test", "/")]))


def test_handles_many_rules_and_urls_for_single_host(spark):
    rules_df = spark.range(0, 200_000, 2).selectExpr(
        "'block' AS action", "'big.test' AS host", "concat('/user/', id, '/') AS path"
    )
    urls_df = spark.range(200_000).selectExpr(
        "id", "concat('http://big.test/user/', id, '/a') AS url"
    )
    result_df = match_rules(urls_df, rules_df)
    expected = "if(id % 2 = 0, concat('big.test/user/', id, '/'), NULL)"
    assert rows(result_df.selectExpr("count(*)", f"every(rule <=> {expected})")) == [
        (200_000, True)
    ]


def test_link_extraction_handles_markup_variants_and_ignores_comments_and_scripts(
    spark,
):
    html = f"""
        <!-- {canonical_link_tag("/comment")} --><script>x = '{canonical_link_tag("/script")}'</script>
        <LINK HREF='../up?a=1&amp;b=2&copy=3' REL='Canonical'><link rel=stylesheet href=canonical>
        <meta content="5; URL='//b.test/moved'" http-equiv=Refresh>
        <meta http-equiv=refresh content=9>
        {canonical_link_tag("http://[broken")}{"<p>filler" * 100_000}{canonical_link_tag("last")}<link <link <!-- open
    """
    links_df = extract_alias_links(
        make_pages_df(spark, [(1, "https://a.test/x/y/z", html), (2, None, html)])
    )
    assert [target for _, target in rows(links_df)] == [
        "https://a.test/x/up?a=1&b=2&copy=3",
        "https://a.test/x/y/last",
        "https://b.test/moved",
    ]


def test_block_rules_propagate_to_aliases_unless_explicitly_allowed(spark):
    pages = [
        (1, "http://short.test/0", None),
        (2, "https://SHORT.test:443/0?utm_source=feed#top", ""),
        (3, "http://mirror.test/", canonical_link_tag("//short.test/7")),
        (4, "http://good.test/", canonical_link_tag("//bad.test/never-crawled")),
        (5, "http://behind-good.test", canonical_link_tag("//good.test")),
        (6, "http://short.test/0?page=2", None),
        (7, "http://other.test/a", canonical_link_tag("b")),
        (8, None, canonical_link_tag("http://bad.test/")),
        (None, "http://bad.test/", None),
    ]
    pages.append(pages[0])
    pages += [
        (n, f"http://farm.test/{n}", canonical_link_tag("//bad.test"))
        for n in range(10, 60)
    ]
    redirects = [
        (f"http://short.test/{n}", f"http://short.test/{n + 1}") for n in range(30)
    ]
    redirects += [
        ("http://short.test/30", "http://bad.test/never-crawled"),
        (None, "http://bad.test/"),
    ]
    redirects_df = spark.createDataFrame(redirects, "source string, target string")

    result_df = classify_pages(
        make_pages_df(spark, pages), make_rules_df(spark), redirects_df
    )
    expected = [(n, None, "block", "bad.test") for n in (1, 1, 2, 3, 5, *range(10, 60))]
    expected += [(n, None, "allow", None) for n in (6, 7, 8)]
    expected += [(4, "good.test/", "allow", None), (None, "bad.test", "block", None)]
    assert rows(result_df.drop("host", "path")) == sort_nulls_first(expected)


def test_empty_pages_and_rules_return_no_rows(spark):
    assert (
        rows(classify_pages(make_pages_df(spark, []), make_rules_df(spark, []))) == []
    )


def test_direct_rules_match_reference_sql_and_determine_verdict(spark, small_data):
    verdicts_df = queries.url_verdicts(spark, small_data)
    assert_matches_sql(
        verdicts_df.drop("verdict", "alias_rule"), queries.OWN_URL_RULES_SQL, small_data
    )
    actions = [(host + path, action) for action, host, path in queries.URL_RULES]
    assert set(rows(verdicts_df.select("rule", "verdict"))) <= {
        *actions,
        (None, "allow"),
    }
