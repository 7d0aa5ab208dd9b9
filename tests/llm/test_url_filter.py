"""Test the token index against brute-force matching, and the site rules against SQL. All URLs are synthetic."""

import random
import re

from pyspark.sql.functions import col, isnotnull, lit, when

from keepline.llm.queries import url_verdicts
from keepline.llm.url_filter import RULES_DDL, index_rules, apply_url_rules
from keepline.operators.frames import create_literal_df
from tests.support import assert_same_table, collect_by_key, get_query_plan

PAGES_DDL = "page_id long, url string"

# The host, path, site rule and verdict of each URL.
EXPECTED_URL_VERDICTS = {
    None: ("", "", None, "allow"),
    "example.org/es/1": ("", "", None, "allow"),
    "http://WWW.Example.ORG/es/1?a#b": (
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://example.org/ES/1": ("example.org", "/ES/1", "org/", "allow"),
    "http://example.org/en/123": (
        "example.org",
        "/en/123",
        "example.org/en/1",
        "block",
    ),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://a.com\n/de/": ("a.com\n", "/de/", None, "allow"),
    "://com/de/\nx": ("com", "/de/\nx", "com/de/", "block"),
    "http://É.com/de": ("É.com", "/de", None, "allow"),
    "http://casino-win.com/en/": ("casino-win.com", "/en/", None, "block"),
    "http://casino-win.com/fr/": ("casino-win.com", "/fr/", "com/fr/", "allow"),
    "http://alphabets.net/casino": ("alphabets.net", "/casino", None, "allow"),
    f"http://a.net/{'x.' * 50_000}exe": (
        "a.net",
        f"/{'x.' * 50_000}exe",
        None,
        "block",
    ),
}


def matches_pattern(pattern: str, text: str) -> bool:
    wildcard_regexes = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
    return bool(
        re.fullmatch(
            "".join(wildcard_regexes.get(char) or re.escape(char) for char in pattern),
            text,
        )
    )


def test_url_verdicts_match_expected_values(spark, corpus):
    corpus.replace(
        "pages",
        [
            {"page_id": page_id, "url": url}
            for page_id, url in enumerate(EXPECTED_URL_VERDICTS)
        ],
    )
    assert [
        row[1:5] for row in sorted(url_verdicts(spark, corpus.folder).collect())
    ] == list(EXPECTED_URL_VERDICTS.values())


def test_site_rules_match_sql_without_reading_html(spark, corpus):
    corpus.replace(
        "pages",
        [
            *corpus.rows("pages"),
            *(
                {"page_id": -1 - n, "url": url}
                for n, url in enumerate(EXPECTED_URL_VERDICTS)
            ),
        ],
    )
    result = url_verdicts(spark, corpus.folder)
    site_verdicts = result.drop("pattern").withColumn(
        "verdict", when(isnotnull("rule"), col("verdict"))
    )
    assert_same_table(site_verdicts, corpus.stated_result("site_rule_verdicts"))
    assert "html" not in get_query_plan(result) and "NestedLoop" not in get_query_plan(
        result
    )


def test_token_index_matches_brute_force(spark, any_lookups):
    rng = random.Random(11)

    def random_string(parts: list[str], max_parts: int) -> str:
        return "".join(rng.choices(parts, k=rng.randint(1, max_parts)))

    host_parts = ["ab", "c", "7", ".", ".", "-"]
    path_parts = ["ab", "C", "/", "/", "?", "+", "(", "\\"]
    urls = [
        (random_string(host_parts, 6), "/" + random_string(path_parts, 6))
        for _ in range(600)
    ]
    rules = [
        (
            random_string([*host_parts, "*", "^"], 3),
            rng.choice("/*") + random_string([*path_parts, "*", "^"], 3),
            verdict,
            priority,
        )
        for verdict in ("allow", "block") * 60
        for priority in (0, 1)
    ]

    def find_best_match(url_host: str, url_path: str) -> tuple:
        matches = [
            (priority, len(host + path), verdict == "block", host + path, verdict)
            for host, path, verdict, priority in rules
            if (
                matches_pattern(host, url_host)
                or matches_pattern(f"*.{host}", url_host)
            )
            and matches_pattern(f"{path}*", url_path)
        ]
        return max(matches, default=(None, "unknown"))[-2:]

    pages = create_literal_df(
        spark, enumerate(f"http://{host}{path}" for host, path in urls), PAGES_DDL
    )
    verdicts = collect_by_key(
        apply_url_rules(
            pages, create_literal_df(spark, rules, RULES_DDL), default="unknown"
        ),
        "page_id",
    )
    assert [
        (verdicts[n]["rule"], verdicts[n]["verdict"]) for n in range(len(urls))
    ] == [find_best_match(*url) for url in urls]
    assert len({row["rule"] for row in verdicts.values()}) > 30


def test_rule_is_indexed_by_rarest_complete_token(spark):
    patterns = [("shop.example.com", "/sale/no"), ("*porn*", ""), ("example.com", "/")]
    rules = create_literal_df(
        spark, [(*pattern, "block", 0) for pattern in patterns], RULES_DDL
    )
    url_tokens = create_literal_df(
        spark,
        zip(["com"] * 4 + ["example"] * 3 + ["shop"] * 2 + ["sale"]),
        "token string",
    )
    token_by_rule = dict(
        index_rules(rules, url_tokens).select("rule", "token").collect()
    )
    assert token_by_rule == {
        "shop.example.com/sale/no": "sale",
        "*porn*": "",
        "example.com/": "example",
    }


def test_handles_nulls_duplicates_ties_and_column_name_collisions(spark, any_lookups):
    pages = create_literal_df(
        spark, [(1, "x://a/b")] * 2 + [(None, "x://a/c")] * 2 + [(1, None)], PAGES_DDL
    )
    pages = pages.withColumns(
        dict.fromkeys(["host", "token", "verdict", "key"], lit("clash"))
    )
    rules = [
        ("a", "/b", "allow", 0),
        ("a", "/b", "block", None),
        (None, "/c", "block", 0),
        ("a", None, None, 9),
    ]
    verdicts = apply_url_rules(
        pages, create_literal_df(spark, rules * 2, RULES_DDL)
    ).select("page_id", "rule", "verdict")
    expected = (
        [(None, "*/c", "block")] * 2 + [(1, None, "allow")] + [(1, "a/b", "block")] * 2
    )
    assert verdicts.orderBy("page_id", "rule").collect() == expected
    assert [
        row["verdict"]
        for row in apply_url_rules(
            pages, create_literal_df(spark, [], RULES_DDL)
        ).collect()
    ] == ["allow"] * 5
