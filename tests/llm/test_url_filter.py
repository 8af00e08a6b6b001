"""All hosts and pages in these tests are synthetic."""

from tallyforge.llm import queries
from tallyforge.llm.tables import read_corpus_table
from tallyforge.llm.url_filter import RULES_SCHEMA, extract_url_aliases, filter_urls
from tallyforge.sources.tables import create_small_table
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_rows, data_dir, collect_sorted_tuples


def run_url_filter(spark, urls, rules=queries.URL_RULES, aliases=()):
    pages_df = add_conflicting_columns(
        create_small_table(spark, urls, "page_id BIGINT, url STRING")
    )
    return filter_urls(
        pages_df,
        create_small_table(spark, rules, RULES_SCHEMA),
        create_small_table(spark, aliases, "url STRING, target STRING"),
    )


def test_longest_matching_rule_takes_precedence(either_plan):
    cases = [
        (
            "https://Example.COM/en/a?x#y",
            "example.com",
            "/en/a",
            "example.com/en/",
            "block",
        ),
        (
            "http://a.b.example.com/en/",
            "a.b.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://www.example.com/en/a",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        ("http://notexample.com/en/a", "notexample.com", "/en/a", "com/", "allow"),
        ("http://example.com/EN/a", "example.com", "/EN/a", "com/", "allow"),
        ("http://example.com?u=http://x.net/fr/", "example.com", "", None, "allow"),
        ("x://É.net/fr/1#/es/", "É.net", "/fr/1", "net/fr/", "block"),
        ("http://x.net:81/fr/1", "x.net:81", "/fr/1", None, "allow"),
        (
            "http://" + "a." * 20_000 + "net/es/",
            "a." * 20_000 + "net",
            "/es/",
            "net/es/",
            "block",
        ),
        ("example.com/en/a", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    verdicts_df = run_url_filter(either_plan, enumerate(case[0] for case in cases))
    assert_rows(verdicts_df.select("url", "host", "path", "rule", "verdict"), cases)


def test_block_propagates_to_aliases_unless_explicitly_allowed(either_plan):
    blocked_url = "http://x.net/fr/1"
    mirrors = [f"http://mirror.org/{number}" for number in range(30)]
    aliases = [(mirror, "http://uncrawled.org/") for mirror in mirrors] + [
        ("https://uncrawled.org", blocked_url),
        (blocked_url, "http://shop.com/1"),
        ("http://shop.com/1", "http://behind.org/1"),
        ("http://free.org/1", "http://free.org/2"),
        ("http://free.org/1", None),
        ("nonsense", blocked_url),
    ]
    expected = [
        (url, "block", blocked_url)
        for url in [*mirrors, "https://www.behind.org/1/?utm_source=x#top"]
    ]
    expected += [
        (url, "allow", None)
        for url in (
            "http://shop.com/1",
            "http://free.org/1",
            "http://behind.org/1?p=2",
            "junk",
        )
    ]
    verdicts_df = run_url_filter(
        either_plan, enumerate(row[0] for row in expected), aliases=aliases
    )
    assert_rows(verdicts_df.select("url", "verdict", "blocked_alias"), expected)


def test_handles_tied_and_invalid_rules_duplicate_rows_and_empty_tables(spark):
    rules = [
        ("block", "a.org", "/"),
        ("allow", "A.org", "/"),
        ("block", "b.org", None),
        (None, "org", "/"),
        ("block", None, "/"),
    ]
    urls = [
        (1, "http://a.org/"),
        (1, "http://a.org/"),
        (None, "http://b.org"),
        (2, "http://c.org/"),
    ]
    expected = [
        (1, "a.org/", "allow"),
        (1, "a.org/", "allow"),
        (None, "b.org", "block"),
        (2, None, "allow"),
    ]
    assert_rows(
        run_url_filter(spark, urls, rules).select("page_id", "rule", "verdict"),
        expected,
    )
    assert_rows(
        run_url_filter(spark, urls[:1], []).select("rule", "verdict"), [(None, "allow")]
    )
    assert_rows(run_url_filter(spark, []), [])


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    pages = [
        (
            "http://a.org/x/1",
            "<LINK href='../2?a=1&amp;b=2' rel=Canonical><link rel=stylesheet href=s.css>",
        ),
        (
            "http://a.org/3",
            """<meta content="0; URL='//b.org/4'" http-equiv="refresh">""",
        ),
        (
            "http://a.org/5",
            "<!-- <link rel=canonical href=/6> --><script>'<link rel=canonical href=/7>'</script>",
        ),
        ("http://a.org/8", "<link rel=canonical href='http://[broken'>"),
        ("http://a.org/9", None),
        (None, "<link rel=canonical href=http://c.org/>"),
    ]
    edges_df = extract_url_aliases(
        add_conflicting_columns(
            create_small_table(spark, pages, "url STRING, html STRING")
        )
    )
    assert_rows(
        edges_df,
        [
            ("http://a.org/x/1", "http://a.org/2?a=1&b=2"),
            ("http://a.org/3", "http://b.org/4"),
        ],
    )


def test_url_verdicts_match_brute_force(spark):
    verdicts = collect_sorted_tuples(queries.url_verdicts(spark, data_dir("sf0.01")))
    assert (
        len(verdicts) == read_corpus_table(spark, data_dir("sf0.01"), "pages").count()
    )
    for _, host, path, rule, verdict, _ in verdicts:
        matching_rules = {
            h + p: action
            for action, h, p in queries.URL_RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        }
        assert rule == max(matching_rules, key=len, default=None)
        assert verdict == matching_rules.get(rule, "allow")
