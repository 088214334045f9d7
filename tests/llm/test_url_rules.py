import random

from pyspark.sql import functions as F

from tests.llm.support import collect_sorted, with_conflicting_columns
from tests.support.checks import get_query_plan
from wardtally.llm.queries import url_verdicts
from wardtally.llm.url_rules import apply_url_rules

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def test_url_verdicts_apply_crawl_rules(spark, tmp_path):
    # These URLs are synthetic test data.
    cases = [
        (
            "https://a.b.Example.ORG/es/1?x=/en/#y",
            "a.b.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/123",
            "example.org",
            "/en/123",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?u=http://x.com/de/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("x://\u00c9.COM/de/\nz", "\u00c9.com", "/de/\nz", "com/de/", "block"),
        (
            "http://" + "a." * 20_000 + "com/fr/",
            "a." * 20_000 + "com",
            "/fr/",
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    cases_with_ids = [*enumerate(cases), (0, cases[0]), (0, cases[2]), (None, cases[1])]
    pages = spark.createDataFrame(
        [(page_id, case[0]) for page_id, case in cases_with_ids], PAGES
    )
    with_conflicting_columns(pages).write.parquet(str(tmp_path / "pages.parquet"))
    result = url_verdicts(spark, str(tmp_path))
    assert collect_sorted(result) == collect_sorted(
        (page_id, *case[1:]) for page_id, case in cases_with_ids
    )
    assert "Python" not in get_query_plan(result)


def test_random_rules_match_brute_force(spark, as_if_large):
    rng = random.Random(0)

    def generate_host_and_path():
        labels = rng.choices("ab", k=rng.randint(1, 4))
        path = rng.choices("x/", k=rng.randint(0, 4))
        return ".".join(labels), "/" + "".join(path)

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    pages = [(page_id, *generate_host_and_path()) for page_id in range(300)]

    def find_longest_match(host, path):
        matches = [
            (len(h + p), verdict == "block", h + p, verdict)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matches)[2:] if matches else (None, "block")

    result = apply_url_rules(
        spark.createDataFrame(
            [(page_id, f"http://{host}{path}") for page_id, host, path in pages], PAGES
        ),
        spark.createDataFrame(
            [*rules, *rules[:5], (None, "/", "allow"), ("a", "/", None)], RULES
        ),
        default="block",
    )
    assert collect_sorted(result) == collect_sorted(
        (*page, *find_longest_match(*page[1:])) for page in pages
    )


def create_crawl_df(spark, n_pages):
    """Return URL verdicts for a synthetic crawl with equal shares of null, blocked and allowed URLs."""
    url = F.format_string(
        "http://w%d.example.org/%s/%d", "id", F.expr("IF(id % 3 = 1, 'es', 'fr')"), "id"
    )
    pages = spark.range(n_pages).select(
        F.col("id").alias("page_id"), F.when(F.col("id") % 3 > 0, url).alias("url")
    )
    return apply_url_rules(
        pages,
        spark.createDataFrame(
            [("org", "/", "allow"), ("example.org", "/es/", "block")], RULES
        ),
    )


def test_materialized_verdicts_are_broadcast_and_do_not_grow_with_page_count(spark):
    result = create_crawl_df(spark, 3000)
    assert spark.read.parquet(*result.inputFiles()).count() == 2
    assert "BroadcastHashJoin" in get_query_plan(
        result
    ) and "SortMergeJoin" not in get_query_plan(result)


def test_skewed_join_keys_preserve_all_pages(spark, as_if_large):
    counts = collect_sorted(
        create_crawl_df(spark, 3000).groupBy("rule", "verdict").count()
    )
    assert counts == [
        ("example.org/es/", "block", 1000),
        ("org/", "allow", 1000),
        (None, "allow", 1000),
    ]


def test_handles_empty_pages_or_rules(spark):
    pages = spark.createDataFrame([(1, "a://b")], PAGES)
    rules = spark.createDataFrame([("B", None, "block")], RULES)
    assert collect_sorted(apply_url_rules(pages, rules)) == [(1, "b", "", "b", "block")]
    assert collect_sorted(apply_url_rules(pages, rules.limit(0))) == [
        (1, "b", "", None, "allow")
    ]
    assert apply_url_rules(pages.limit(0), rules).count() == 0
