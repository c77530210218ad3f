import random
import re
from collections import Counter

from talekin.llm import queries, queries_sql
from talekin.llm.url_filter import apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.making import run_sql, with_conflicting_columns

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"


def brute_force(page_id, url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda letter: letter[0].lower(), url_match[1]), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + prefix), len(domain), verdict, domain + prefix)
        for domain, prefix, verdict in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return page_id, host, path, rule, verdict


def run_url_filter(spark, pages, rules, **options):
    pages_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES), "host path rule verdict key depth range"
    )
    return Counter(
        map(
            tuple,
            apply_url_rules(
                pages_df, spark.createDataFrame(rules, RULES), **options
            ).collect(),
        )
    )


def test_nested_rules_across_many_ranges_match_brute_force(spark, configure):
    configure({"spark.sql.shuffle.partitions": "23"})
    rng = random.Random(1)

    def generate_host():
        return ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 4)))

    def generate_path():
        return "/" + "".join(rng.choices("a/!é", k=rng.randint(0, 4)))

    long_path = "/" + "a" * 400
    rules = [
        (generate_host(), generate_path(), rng.choice(["allow", "block"]))
        for _ in range(300)
    ]
    rules += [
        ("a", "", "block"),
        ("ab.a", long_path, "allow"),
        ("ab.a", f"{long_path}b", "block"),
    ]
    urls = [
        f"http://{generate_host()}{generate_path()}?q=://x" for _ in range(2000)
    ] + [f"https://AB.a{long_path}"] * 1000
    urls += [None, "", "ab.a/", "://", "x://É.A", "x://a#/a", "x://a:80/"]
    urls += [f"x://ab.a{long_path}b", "x://" + "a." * 50_000 + "a/"]
    pages = [
        *enumerate(urls),
        (5, urls[5]),
        (None, urls[6]),
        (None, urls[6]),
        (None, None),
    ]
    assert run_url_filter(spark, pages, rules) == Counter(
        brute_force(*page, rules) for page in pages
    )


def test_handles_edge_case_rules_and_empty_tables(spark):
    pages = [(1, "http://a.org/x")]
    invalid_rules = [
        (None, "/", "block"),
        ("", "", "block"),
        ("org", "/", None),
        ("org", "/", "maybe"),
    ]
    assert run_url_filter(spark, pages, [*invalid_rules, ("ORG", None, "block")]) == {
        (1, "a.org", "/x", "org", "block"): 1
    }
    assert run_url_filter(spark, pages, [], default="block") == {
        (1, "a.org", "/x", None, "block"): 1
    }
    assert not run_url_filter(
        spark, [], [("org", "/", "block")]
    ) and not run_url_filter(spark, [], [])


def test_query_matches_reference_sql(spark, export_folder):
    expected = run_sql(queries_sql.URL_VERDICTS_SQL, export_folder, "pages")
    assert_same_rows(queries.url_verdicts(spark, export_folder).toArrow(), expected)
