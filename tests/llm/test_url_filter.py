import itertools
import re

import duckdb
import pytest

from meterloom.llm import joins
from meterloom.llm.queries import url_verdicts
from meterloom.llm.queries_sql import URL_VERDICTS
from meterloom.llm.url_filter import apply_url_rules
from tests.compare import assert_same_rows, frame
from tests.llm.corpus import get_executed_plan, with_conflicting_columns, write_table

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://example.com",
    "http://example.com?/en/",
    "HTTP://WWW.Example.COM/en/a?b#c",
    "http://www.example.com/EN/",
    "http://a.www.example.com/en/",
    "http://awww.example.com/en/",
    "http://notexample.com/en/x",
    "http://example.com:80/en/",
    "http://example.com/en",
    "http://É.net/fr/#/es/",
    "http://.net/es/\n",
    "http://a.org/r?u=http://example.com/en/",
    "http://" + "a." * 50_000 + "net/es/" + "b/" * 50_000,
]


def sql_rows(data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/pages.parquet").create_view("pages")
        return conn.sql(URL_VERDICTS).fetchall()


def test_sample_verdicts_match_sql_and_prune_html_column(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    assert "html" not in get_executed_plan(verdicts_df)
    assert_same_rows(verdicts_df, sql_rows(sample_dir))


def test_edge_case_urls_and_ids_match_sql(spark, folder):
    rows = [
        *enumerate(EDGE_CASE_URLS),
        (None, EDGE_CASE_URLS[6]),
        (8, EDGE_CASE_URLS[8]),
        (8, EDGE_CASE_URLS[9]),
    ]
    write_table(spark, folder, "pages", rows, PAGES)
    assert_same_rows(url_verdicts(spark, str(folder)), sql_rows(folder))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_hash_prefix_collisions_are_resolved_by_full_digest(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    hosts = [
        ".".join(labels)
        for n in (1, 2, 3)
        for labels in itertools.product("abc", repeat=n)
    ]
    paths = ["", "/", "/x", "/x/", "/xy", "/x/y/z", "/y.html"]
    host_paths = list(itertools.product(hosts, paths))
    rules = [
        (*host_path, ("allow", "block")[n % 2])
        for n, host_path in enumerate(host_paths[::3])
    ]
    pages = [(n, f"http://{host}{path}?q") for n, (host, path) in enumerate(host_paths)]

    def build_expected_row(page_id, url):
        host, path = re.search("://([^/?]*)([^?]*)", url).groups()
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return (
            page_id,
            host,
            path,
            *max(matching_rules, default=(0, 0, None, "block"))[2:],
        )

    pages_df = with_conflicting_columns(frame(spark, pages, PAGES))
    verdicts_df = apply_url_rules(
        pages_df, frame(spark, rules, RULES), default="block", prefix_bytes=1
    )
    assert_same_rows(verdicts_df, [build_expected_row(*page) for page in pages])


def test_conflicting_and_malformed_rules(spark):
    rules = [
        ("A.org", "/", "allow"),
        ("a.org", "/", "block"),
        ("b.org", None, "block"),
        (None, "/", "block"),
        ("c.org", "/", None),
        ("c.or", "g/", "block"),
    ]
    pages_df = frame(
        spark, enumerate(["x://a.org/1", "x://b.org", "x://c.org/"]), PAGES
    )
    verdicts_df = apply_url_rules(pages_df, frame(spark, rules, RULES)).select(
        "page_id", "rule", "verdict"
    )
    assert_same_rows(
        verdicts_df, [(0, "a.org/", "block"), (1, "b.org", "block"), (2, None, "allow")]
    )


def test_empty_rules_and_empty_pages(spark):
    empty_rules_df = frame(spark, [], RULES)
    single_page_df = frame(spark, [(1, "x://a/b")], PAGES)
    assert_same_rows(
        apply_url_rules(single_page_df, empty_rules_df), [(1, "a", "/b", None, "allow")]
    )
    assert_same_rows(apply_url_rules(frame(spark, [], PAGES), empty_rules_df), [])
