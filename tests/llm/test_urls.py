"""Test the URL rule range join against a brute-force match of every rule on every URL."""

from random import Random

from caderneta.llm import queries, urls
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, create_dataframe, rows

RULES_SCHEMA = "host string, path string, verdict string"


def get_url_verdicts(spark, page_urls, rules) -> list[tuple]:
    pages_df = add_conflicting_columns(
        create_dataframe(spark, "url string, host int", [(url, 0) for url in page_urls])
    )
    result_df = urls.apply_url_rules(
        pages_df, create_dataframe(spark, RULES_SCHEMA, rules)
    )
    assert {"winner", "range", "key"} <= set(result_df.columns)
    return rows(result_df, "url", "host", "path", "rule", "verdict")


def test_nested_rules_match_brute_force_reference(either_spark):
    rng = Random(1)

    def random_host_and_path() -> tuple[str, str]:
        labels = rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 3))
        return ".".join(labels), "/" + "".join(
            rng.choices(["x", "/", "y", "\U0010ffff"], k=rng.randint(0, 3))
        )

    rules = [
        (*random_host_and_path(), rng.choice([urls.ALLOW, urls.BLOCK]))
        for _ in range(150)
    ]
    url_parts = [random_host_and_path() for _ in range(400)] + [("a.b", "/x")] * 200
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(suffix + prefix), len(suffix), suffix + prefix, verdict)
            for suffix, prefix, verdict in rules
            if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
        ]
        expected.append(
            (
                f"http://{host}{path}",
                host,
                path,
                *max(matching_rules, default=(None, urls.ALLOW))[-2:],
            )
        )
    assert_same_rows(
        get_url_verdicts(either_spark, [row[0] for row in expected], rules), expected
    )


def test_edge_case_urls_and_rules(spark):
    long_path = "/es/" + "x" * 200_000
    expected = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.com/en/", "", "", None, "allow"),
        (
            "HTTP://WWW.Example.COM/en/a?b#c",
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        (
            "x://É.example.com/en/\n://b",
            "É.example.com",
            "/en/\n://b",
            "example.com/en/",
            "block",
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("x://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("x://example.com?/en/", "example.com", "", None, "allow"),
        ("x://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://a.org", "a.org", "", "org", "block"),
        ("x://net" + long_path, "net", long_path, "net/es/", "block"),
    ]
    rules = [
        *queries.URL_RULES,
        (None, "/", "block"),
        ("com", "/EN", None),
        ("ORG", None, "block"),
    ]
    assert_same_rows(
        get_url_verdicts(spark, [row[0] for row in expected], rules), expected
    )


def test_empty_tables(spark):
    assert get_url_verdicts(spark, ["x://a/b"], []) == [
        ("x://a/b", "a", "/b", None, "allow")
    ]
    assert get_url_verdicts(spark, [], queries.URL_RULES) == []
