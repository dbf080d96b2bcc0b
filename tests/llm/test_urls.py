import random
from collections import Counter

from pyspark.sql.functions import coalesce, substring_index, when

from tests.llm.corpus import collect_row_counts
from tillstar.llm.queries import SITE_RULES
from tillstar.llm.urls import ALLOW, BLOCK, UrlRule, apply_url_rules

PAGES_SCHEMA = "page_id bigint, url string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    # All URLs are synthetic.
    expected = [
        (
            1,
            "https://Example.COM/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            1,
            "https://Example.COM/en/a?b#c",
            "example.com",
            "/en/a",
            "example.com/en/",
            BLOCK,
        ),
        (
            1,
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (2, "http://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        (3, "http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        (4, "http://example.com?/en/", "example.com", "", None, ALLOW),
        (
            5,
            "http://a.org/b.net/es/?u=http://c.net/fr/",
            "a.org",
            "/b.net/es/",
            None,
            ALLOW,
        ),
        (
            6,
            "://net/fr/" + "x" * 100_000,
            "net",
            "/fr/" + "x" * 100_000,
            "net/fr/",
            BLOCK,
        ),
        (7, "http://É.net:80/es/", "É.net:80", "/es/", None, ALLOW),
        (8, "a.net/es/", "", "", None, ALLOW),
        (9, "", "", "", None, ALLOW),
        (None, "ftp://a\n.net/es/\n", "a\n.net", "/es/\n", "net/es/", BLOCK),
        (None, None, "", "", None, ALLOW),
    ]
    assert collect_row_counts(
        apply_url_rules(
            spark.createDataFrame([row[:2] for row in expected], PAGES_SCHEMA),
            SITE_RULES,
        )
    ) == Counter(expected)


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = random.Random(0)
    tokens = ["ad", "ads", "bad", "shop", "x1", "Shop", "news", "to"]

    def join_random_tokens(separators: str, count: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(tokens) for _ in range(count)
        )

    patterns = {
        join_random_tokens("^*/-", rng.randint(2, 3))[i % 2 :]
        + rng.choice(["", "^", "*"])
        for i in range(60)
    }
    rules = [
        UrlRule.pattern(BLOCK, pattern)
        for pattern in sorted(patterns, key=lambda name: (len(name), name))
    ]
    pages_df = spark.createDataFrame(
        [(i, f"http://site.org/{join_random_tokens('/-._', 4)}") for i in range(500)],
        PAGES_SCHEMA,
    )
    url_without_scheme = substring_index("url", "://", -1)
    expected_rule = coalesce(
        *(
            when(url_without_scheme.rlike(rule.regex), rule.name)
            for rule in reversed(rules)
        )
    )
    actual = collect_row_counts(apply_url_rules(pages_df, rules), "page_id", "rule")
    assert actual == collect_row_counts(
        pages_df.select("page_id", expected_rule.alias("rule"))
    )
    assert len({rule for _, rule in actual}) > 20


def test_handles_empty_rules_empty_input_and_column_name_collisions(spark):
    pages_df = spark.createDataFrame(
        [(1, "http://a.com/", "mine", "old")],
        f"{PAGES_SCHEMA}, token string, verdict string",
    )
    assert collect_row_counts(
        apply_url_rules(pages_df, [], default=BLOCK), "token", "rule", "verdict"
    ) == {("mine", None, BLOCK): 1}
    assert apply_url_rules(pages_df.limit(0), SITE_RULES).count() == 0
