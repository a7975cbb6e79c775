from itertools import product

import pytest
from pyspark.sql import functions as F

from fieldtrace.llm.queries import URL_RULES
from fieldtrace.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

LABEL_COLUMNS = "url string, blocked boolean"
BLOCK_ALL_MODEL = UrlModel((5.0, 0.0))


def test_applies_longest_matching_rule_and_falls_back_to_model(spark):
    long_path = "/" + "very/long/" * 30_000
    cases = [
        (
            "https://A.Example.COM/en/X?q=/#f",
            "a.example.com",
            "/en/X",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://m.www.example.com/en/",
            "m.www.example.com",
            "/en/",
            str(URL_RULES[2]),
            ALLOW,
        ),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://example.com/EN/", "example.com", "/EN/", "com/", ALLOW),
        ("http://myexample.com/en/", "myexample.com", "/en/", "com/", ALLOW),
        ("x://É.net/fr/a://b.com/", "É.net", "/fr/a://b.com/", "net/fr/", BLOCK),
        ("http://a.com" + long_path, "a.com", long_path, "com/", ALLOW),
        ("http://a.com?/en/", "a.com", "", None, BLOCK),
        ("http://a.com:80/", "a.com:80", "/", None, BLOCK),
        ("example.com/en/", "", "", None, BLOCK),
        ("", "", "", None, BLOCK),
        (None, "", "", None, BLOCK),
    ]
    urls = with_clashing_columns(
        make_documents(spark, [case[:1] for case in cases], "url string")
    )
    rows = classify_urls(
        urls.withColumn("host", F.lit(7)), BLOCK_ALL_MODEL, URL_RULES
    ).collect()
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == cases
    assert_clashing_columns_preserved(rows)


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [Rule(ALLOW, "a.org"), Rule(BLOCK, "a.org"), Rule(ALLOW, "a.org")]
    urls = make_documents(spark, [("http://a.org/",)], "url string")
    assert classify_urls(urls, UrlModel((-5.0, 0.0)), rules).first().verdict == BLOCK
    with pytest.raises(ValueError, match="verdict"):
        Rule("maybe", "a.org")


def test_model_generalises_to_unseen_hosts_and_paths(spark):
    # These URLs are synthetic test data.
    def make_labelled_urls(*prefixes: str) -> list[tuple]:
        parts = product(
            prefixes, ("casino", "garden", "museum"), ("pills", "story", "about")
        )
        return [
            (
                f"http://{prefix}{topic}.example/{page}",
                topic == "casino" or page == "pills",
            )
            for prefix, topic, page in parts
        ]

    labelled = make_labelled_urls("my", "top-", "www.") * 2 + [
        (None, True),
        ("http://x/", None),
    ]
    model = train_url_model(
        make_documents(spark, labelled, LABEL_COLUMNS), n_slots=4096, n_steps=10
    )
    classified = classify_urls(
        make_documents(spark, make_labelled_urls("royal", "m.old-"), LABEL_COLUMNS),
        model,
    ).collect()
    assert [row.verdict == BLOCK for row in classified] == [
        row.blocked for row in classified
    ]


def test_empty_tables(spark):
    empty_df = make_documents(spark, [], LABEL_COLUMNS)
    assert classify_urls(empty_df, BLOCK_ALL_MODEL, URL_RULES).collect() == []
    classified = classify_urls(
        make_documents(spark, [("http://a/",)], "url string"), train_url_model(empty_df)
    )
    assert classified.select("block_probability", "verdict").collect() == [(0.5, ALLOW)]
