from pyspark.sql.functions import lit

from platelot.llm.queries import URL_RULES
from platelot.llm.url_filter import UrlRule, classify_urls, build_term_weights
from tests.support import make_df


def collect_classified_urls(spark, urls, *columns, **options):
    urls_df = make_df(spark, "url string", [(url,) for url in urls]).withColumn(
        "rule", lit(0)
    )
    return [
        tuple(row)
        for row in classify_urls(urls_df, **options).select(*columns).collect()
    ]


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "s://A.Example.NET/en/xxx?x#y": (
            "a.example.net",
            "/en/xxx",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?next=/en/": ("example.net", "", None, "allow"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "x://org/fr/a://b\nc": ("org", "/fr/a://b\nc", "org/fr/", "allow"),
        "http://É.net:80/": ("É.net:80", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    actual = collect_classified_urls(
        spark, [*cases] * 2, "host", "path", "rule", "verdict", rules=URL_RULES
    )
    assert actual == [*cases.values()] * 2


def test_blocks_on_one_strict_term_or_two_distinct_soft_terms(spark):
    cases = {
        "http://CASINO777.example/": (["casino"], "block"),
        "http://a.example/%70orn": (["porn"], "block"),
        "http://free-bets.example/": (["bets", "free"], "block"),
        "http://free.example/free?free": (["free"], "allow"),
        "http://essex.example/alphabet/winter/specialist": ([], "allow"),
        "http://a.example/"
        + "x" * 100_000
        + "/poker_bonus": (["bonus", "poker"], "block"),
    }
    assert collect_classified_urls(spark, cases, "terms", "verdict") == [
        *cases.values()
    ]


def test_custom_term_weights_and_rule_tie_breaking(spark):
    urls = ["http://a.b/Get_rich", "http://a.b/x-y", "http://a.b/x-y-z", "http://c.d/"]
    weights = build_term_weights(["get rich"], "xyz", soft_hits=3)
    rules = [UrlRule("allow", "c.d", "/"), UrlRule("block", "c.d", "/")]
    verdicts = collect_classified_urls(
        spark, urls, "verdict", weights=weights, rules=rules
    )
    assert verdicts == [("block",), ("allow",), ("block",), ("block",)]
    assert collect_classified_urls(
        spark, ["http://casino.example"], "verdict", weights={}
    ) == [("allow",)]
