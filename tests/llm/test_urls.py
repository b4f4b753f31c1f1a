import random
import re
from collections import Counter
from math import log2
from string import ascii_lowercase, digits
from urllib.parse import urlsplit

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors

from fleetpanel.llm import urls
from fleetpanel.llm.queries import URL_RULES
from fleetpanel.llm.urls import UrlFilter, weak_label_urls
from tests.llm.corpus import get_executed_plan

LABELLED_SCHEMA = "url string, blocked boolean"


def make_labelled_url(rng):
    """Return (url, blocked); blocked URLs have a random host, many parameters or a bad suffix."""
    domain = rng.choice(["news", "garden", "library"])
    suffix = rng.choice(["test", "home"])
    variant, query = rng.randrange(8), ""
    if variant == 0:
        domain = "".join(rng.choices(ascii_lowercase + digits * 3, k=14))
    elif variant == 1:
        query = "?" + "&".join(
            f"{letter}=1" for letter in "abcdef"[: rng.randint(4, 6)]
        )
    elif variant == 2:
        suffix = "tset"
    path = "a/" * rng.randint(0, 3)
    return f"https://{domain}.{suffix}/{path}{rng.randrange(9999)}{query}", variant < 3


def test_filter_is_accurate_on_held_out_urls_without_python_udfs(spark):
    rng = random.Random(0)
    train_rows = [make_labelled_url(rng) for _ in range(1500)] + [
        (None, True),
        ("http://a.test/", None),
    ]
    url_filter = UrlFilter.train(
        spark.createDataFrame(train_rows, LABELLED_SCHEMA), n_trees=6, max_labelled=1000
    )
    scored_df = url_filter.judge(
        spark.createDataFrame(
            [make_labelled_url(rng) for _ in range(500)], LABELLED_SCHEMA
        )
    )
    assert (
        sum((row.verdict == "block") == row.blocked for row in scored_df.collect())
        >= 495
    )
    assert not re.search("Python|Pandas|Arrow|UDF", get_executed_plan(scored_df))


def reference_features(url):
    def entropy(text):
        return -sum(n / len(text) * log2(n / len(text)) for n in Counter(text).values())

    _, host, path, query, _ = urlsplit(url)
    return [
        *map(len, (url, host, path, query)),
        *(path.count("/"), host.count("."), host.count("-")),
        *(sum(map(digits.count, text)) / len(text) for text in (url, host)),
        *map(entropy, (url, host)),
        *(sum(map(bool, query.split("&"))), url.count("%")),
    ]


def test_features_match_python_reference_and_scores_match_mllib(spark, monkeypatch):
    models, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: models.append(original_fit(*args)) or models[0],
    )
    rng = random.Random(1)
    train_rows = [make_labelled_url(rng) for _ in range(300)] + [
        ("http://a-1.é.test/%20😀?a&&b#c?d", True)
    ]
    labelled_df = spark.createDataFrame(train_rows, LABELLED_SCHEMA)
    url_filter = UrlFilter.train(labelled_df, n_trees=3)
    parsed_df = labelled_df.select(*urls._split_url(labelled_df.url))
    features_df, feature_cols = urls._with_features(
        parsed_df, url_filter.suffixes, url_filter.block_rate
    )
    scores = dict(url_filter.judge(labelled_df).select("url", "block_score").collect())
    for url, *features in features_df.select("url", *feature_cols).collect():
        assert features[:13] == pytest.approx(reference_features(url))
        assert scores[url] == pytest.approx(
            models[0].predictProbability(Vectors.dense(features))[1]
        )


def test_untrained_filter_applies_rules_and_handles_edge_case_urls(spark):
    long_path = "/" + "x" * 100_000
    cases = {
        "http://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?u=http://b.net/": ("a.net", "", None, "allow"),
        "http://a.net:80/": ("a.net:80", "/", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://example.com/de/\n#/": (
            "example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "://É😀.org/fr/": ("É😀.org", "/fr/", "org/fr/", "allow"),
        f"http://a.net{long_path}": ("a.net", long_path, "net/", "block"),
        "a.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    untrained_filter = UrlFilter.train(spark.createDataFrame([], LABELLED_SCHEMA))
    pages_df = spark.createDataFrame(
        [(url, 1, 2) for url in cases] * 2, "url string, host int, n int"
    )
    scored_df = untrained_filter.judge(pages_df, URL_RULES)
    assert scored_df.columns == [
        "url",
        "n",
        "host",
        "path",
        "rule",
        "verdict",
        "block_score",
    ]
    assert [tuple(row[:6]) for row in scored_df.collect()] == [
        (url, 2, *expected) for url, expected in cases.items()
    ] * 2
    assert untrained_filter.judge(pages_df.limit(0)).count() == 0


def test_weak_labels_match_whole_host_words_and_single_class_training_works(spark):
    page_urls = ["http://big-casino7.test/", "http://roads.test/casino"]
    labelled_df = weak_label_urls(
        spark.createDataFrame([(url,) for url in page_urls], "url string")
    )
    assert [row.blocked for row in labelled_df.collect()] == [True, False]
    scored_df = UrlFilter.train(labelled_df.where("NOT blocked"), n_trees=2).judge(
        labelled_df
    )
    assert {row.verdict for row in scored_df.collect()} == {"allow"}
