import random
from collections import Counter
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetpanel.llm import quality
from fleetpanel.llm.fitting import bounded_sample
from fleetpanel.llm.quality import classify_quality
from fleetpanel.llm.queries import classify_documents
from fleetpanel.llm.telling_words import DiscriminativeWords
from fleetpanel.llm.urls import extract_host, extract_section
from tests.llm.corpus import random_words, prose

DOCS_SCHEMA = "doc_id bigint, text string, url string"
LABELS_SCHEMA = "doc_id bigint, quality int"


def make_corrupted_text(rng):
    """Generate synthetic, deliberately corrupted text."""
    words = random_words(rng, rng.randint(30, 200))
    variants = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 30)),
    ]
    return rng.choice(variants)


def abusive(rng, n_words):
    """Generate well-formed text containing three placeholder insults."""
    words = prose(rng, n_words).split()
    for insult in rng.choices(["blorp", "snerk", "Grizzle", "wazzock"], k=3):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def classify(spark, docs, labels, **kwargs):
    docs = spark.createDataFrame(docs, DOCS_SCHEMA).selectExpr(
        "*", "1 AS label", "2 AS host", "3 AS keep"
    )
    site_columns = extract_host(F.col("url")), extract_section(F.col("url"))
    return classify_quality(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), *site_columns, **kwargs
    ).collect()


def test_held_out_accuracy_and_edge_case_rows(spark):
    rng = random.Random(0)
    ground_truth = [rng.random() < 0.8 for _ in range(900)]
    docs = [
        (
            i,
            prose(rng, rng.randint(20, 400)) if is_good else make_corrupted_text(rng),
            f"http://h{i % 7}.test/a/",
        )
        for i, is_good in enumerate(ground_truth)
    ]
    edge_cases = [
        (1000, None, None),
        (1001, " \n", "nonsense"),
        (None, prose(rng, 80), None),
    ]
    edge_cases += [
        (1002, prose(rng, 300) + " spam" * 200_000, None),
        *[(1003, prose(rng, 90), None)] * 2,
    ]
    labels = [(i, int(ground_truth[i])) for i in [*range(400), 3, 3]] + [
        (500, None),
        (None, 1),
        (9999, 0),
    ]
    predictions = classify(spark, docs + edge_cases, labels, max_labelled=300)
    assert len(predictions) == len(docs + edge_cases)
    keep_by_id = {row.doc_id: row.keep for row in predictions}
    assert sum(keep_by_id[i] == ground_truth[i] for i in range(400, 900)) >= 495
    assert [keep_by_id[i] for i, _, _ in edge_cases] == [
        False,
        False,
        True,
        False,
        True,
        True,
    ]


def test_word_features_separate_held_out_toxic_and_clean_documents(spark):
    rng = random.Random(1)
    generators = rng.choices(
        [prose, abusive, lambda rng, _: make_corrupted_text(rng)], [7, 2, 1], k=800
    )
    texts = [generate(rng, rng.randint(40, 600)) for generate in generators]
    docs = [(i, text, f"s{i % 5}", "en") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(
        docs, "doc_id bigint, text string, source string, lang string"
    )
    labels = [
        (i, int(generators[i] in (prose, abusive)), int(generators[i] is abusive))
        for i in range(400)
    ]
    labels = spark.createDataFrame(
        [*labels, (400, None, None)], f"{LABELS_SCHEMA}, toxic int"
    )
    held_out = classify_documents(docs, labels).filter("doc_id >= 400").collect()
    assert len(held_out) == 400
    assert sum(row.keep != (generators[row.doc_id] is prose) for row in held_out) <= 2


def compute_evidence(spark, training_data, texts, n_common=9):
    """Return the overall and high-confidence evidence for each (text, training label) pair."""
    training_data = spark.createDataFrame(training_data, "text string, label double")
    model = DiscriminativeWords.learn(training_data, n_common)
    rows = [(n, *example) for n, example in enumerate(texts)]
    evidence_df = model.with_evidence(
        spark.createDataFrame(rows, "n int, text string, taught double")
    )
    return np.array(sorted(evidence_df.drop("taught").collect()))[:, 1:].T


def test_evidence_excludes_own_training_label(spark):
    rows = [("plain words", 1.0)] * 2000 + [("plain BLORP", 0.0)] * 5
    rows += [("plain oddity", 0.0), (None, 0.0), ("blorp", None)]
    texts = ["oddity", "oddity", "blorp", "blorp", "plain words", "", None]
    training_labels = [None, 0.0, None, 0.0, 1.0, None, 0.0]
    rare_unseen, rare_train, common_unseen, common_train, *rest = compute_evidence(
        spark, rows, zip(texts, training_labels)
    )[0]
    assert common_unseen > common_train > rare_unseen > rare_train == 0 and rest == [
        0,
        0,
        0,
    ]


def test_weak_evidence_accumulates_across_words(spark):
    # Each placeholder insult occurs in too few negative examples to be high-confidence evidence.
    rows = [("plain words", 1.0)] * 16 + [("blorp snerk grizzle wazzock", 0.0)] * 2
    texts = ["plain words", "blorp", "blorp snerk", "blorp snerk grizzle wazzock"]
    (no_hits, one_hit, two_hits, four_hits), high_confidence = compute_evidence(
        spark, rows, [(text, None) for text in texts]
    )
    assert 0 == no_hits < one_hit < two_hits < four_hits and not high_confidence.any()


def test_vocabulary_does_not_leak_training_labels(spark):
    rows = [("plain words", 1.0)] * 20 + [("common", 0.0)] * 5
    rows += [("first second third", 0.0), ("first", 0.0), ("second", 1.0)]
    bad, good, unseen = compute_evidence(
        spark, rows, [*rows[-2:], ("third", None)], n_common=2
    )[0]
    assert bad == good == unseen > 0


@pytest.mark.parametrize("n_common", [5, 10_000])
def test_all_discriminative_words_contribute_regardless_of_n_common(spark, n_common):
    rng = random.Random(2)
    rows = [
        (abusive(rng, 40), 0.0) if n % 5 == 0 else (prose(rng, 60), 1.0)
        for n in range(150)
    ]
    bad_counts, good_counts = (
        Counter(
            word
            for text, y in rows
            if y == label
            for word in {*text.encode().lower().split()}
        )
        for label in (0, 1)
    )
    bad_rate = (bad_counts.total() + 0.5) / (
        bad_counts.total() + good_counts.total() + 1
    )

    def score_word(word, training_label):
        n_bad = bad_counts[word] - (training_label == 0)
        n_good = good_counts[word] - (training_label == 1)
        if n_bad <= bad_rate * (n_bad + n_good):
            return 0
        counts_and_priors = [(n_bad, bad_rate), (n_good, 1 - bad_rate)]
        log_likelihood_ratio = sum(
            n * log(n / (n_bad + n_good) / prior) for n, prior in counts_and_priors if n
        )
        return ((1 + n_bad / bad_rate) / (1 + n_good / (1 - bad_rate)) - 1) * min(
            log_likelihood_ratio / 4, 1
        ) ** 2

    texts = rows + [(abusive(rng, 80), None) for _ in range(20)]
    sums = [
        sum(score_word(word, y) for word in text.encode().lower().split())
        for text, y in texts
    ]
    assert compute_evidence(spark, rows, texts, n_common)[0] == pytest.approx(
        np.log1p(sums)
    )


def test_site_priors_match_full_covariance_solution(spark, monkeypatch):
    weights = {1: 3.0, 0: 8.0}
    monkeypatch.setattr(
        quality, "_prior_weight", lambda _, parents, noise: weights[len(parents)]
    )
    rng = np.random.default_rng(3)
    path = rng.integers(0, 14, 50)
    value = rng.random(50)
    rows = zip(range(50), (path // 3).tolist(), path.tolist(), value.tolist())
    rows = spark.createDataFrame(rows, "id int, host int, path int, value double")
    priors_df = quality.with_site_priors(rows)

    covariance = (
        np.equal.outer(path, path) / 3 + np.equal.outer(path // 3, path // 3) / 8
    )
    global_mean = (value.sum() + 0.5) / 51
    for row in priors_df.collect():
        other_paths = path != row.path
        same_path_values = value[(path == row.path) & (np.arange(50) != row.id)]
        coefficients = np.linalg.solve(
            (covariance + np.eye(50))[other_paths][:, other_paths],
            value[other_paths] - global_mean,
        )
        host_prior = (
            global_mean + (path[other_paths] // 3 == row.host) / 8 @ coefficients
        )
        assert row.host_prior == pytest.approx(host_prior)
        assert row.path_prior == pytest.approx(
            np.mean([*same_path_values, *[host_prior] * 3])
        )


def test_site_priors_rank_identical_texts_and_shrink_sparse_sites(spark):
    sites = {
        "good.test/a": (60, 57),
        "good.test/b": (60, 56),
        "good.test/forum": (60, 6),
    }
    sites |= {f"bad.test/{path}": (60, 4) for path in "abc"} | {"tiny.test/a": (1, 0)}
    sites |= {f"fine{n}.test/{path}": (30, 27) for n in range(3) for path in "ab"}
    pages = [
        (site, int(i < n_good)) for site, (n, n_good) in sites.items() for i in range(n)
    ]
    eval_sites = [*sites, "bad.test/new", "good.test/new", "unknown.test/a"]
    urls = [site for site, _ in pages] + eval_sites
    docs = [
        (i, "The very same words.", f"https://{site}/{i}")
        for i, site in enumerate(urls)
    ]
    predictions = classify(
        spark, docs, [(i, label) for i, (_, label) in enumerate(pages)]
    )
    scores = {
        urls[row.doc_id]: row.quality_score
        for row in predictions
        if row.doc_id >= len(pages)
    }
    assert (
        scores["good.test/a"] > 0.85
        and scores["good.test/forum"] < 0.2 > scores["bad.test/a"]
    )
    assert scores["bad.test/a"] < scores["bad.test/new"] < scores["unknown.test/a"]
    assert scores["bad.test/a"] < scores["tiny.test/a"] < scores["unknown.test/a"]
    assert scores["unknown.test/a"] == pytest.approx(
        sum(y for _, y in pages) / len(pages), abs=0.01
    )


def test_keeps_all_documents_when_labels_are_empty(spark):
    predictions = classify(
        spark, [(1, "Some words.", None), (2, "!! !!", "http://a.test/")], []
    )
    assert [(row.quality_score, row.keep) for row in predictions] == [(0.5, True)] * 2


def test_empty_input_returns_no_rows(spark):
    assert classify(spark, [], [(1, 1)]) == []


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(spark.range(0, 5000, 1, n), 50, ["id"]).collect() for n in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_only_bounded_label_sample_is_broadcast(spark, monkeypatch):
    rng = random.Random(1)
    broadcast_sizes = []
    original_broadcast = F.broadcast

    def spy_broadcast(df):
        if "label" in df.columns:
            broadcast_sizes.append(df.count())
        return original_broadcast(df)

    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    docs = [
        (i, prose(rng, 40) if i % 2 else make_corrupted_text(rng), None)
        for i in range(60)
    ]
    assert (
        len(classify(spark, docs, [(i, i % 2) for i in range(60)], max_labelled=20))
        == 60
    )
    assert set(broadcast_sizes) == {20}
