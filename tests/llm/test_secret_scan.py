"""All credentials in these tests are fake."""

import random
import re
from dataclasses import replace
from string import ascii_letters, digits

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fleetpanel.llm import char_cnn
from fleetpanel.llm.queries import secret_findings
from fleetpanel.llm.secret_scan import SecretScanner, weak_label_findings
from tests.llm.corpus import prose

DOCS_SCHEMA = "doc_id bigint, text string"
FINDINGS_SCHEMA = "before string, value string, after string, is_secret boolean"
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def find_secrets_by_rules(text):
    spans = [
        ("assign", *m.span())
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) > 5
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def make_random_key(rng):
    return "".join(rng.choices(ascii_letters + digits, k=rng.randint(20, 44)))


def make_long_word(rng):
    return "".join(
        rng.choices(["ka", "to", "ren", "sol", "ing", "ble"], k=rng.randint(8, 10))
    )


def scan(spark, scan_fn, texts):
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA).withColumn(
        "kind", F.lit(1)
    )
    return [
        row[1]
        for row in sorted(docs_df.select("doc_id", scan_fn(F.col("text"))).collect())
    ]


def test_rule_findings_match_reference_regex_code_point_offsets(spark):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_KEY",
        "apikey",
        "ſecret",
        "passwd",
        "=",
        ":",
        " ",
        "'",
        '"',
        "é😀",
        "\n",
    ]
    fragments += [
        "token = ",
        "abc",
        "x.y-z/12",
        "AKIA",
        "EXAMPLE0",
        "0123456789ab",
        "0" * 11,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1500)]
    texts += [
        None,
        "token=ab:secret=abcdef",
        "token=secret='abcdef",
        "é " * 1_500_000 + "ab" * 12,
    ]
    findings = scan(spark, SecretScanner().find, texts)
    assert [[f[:3] for f in row] for row in findings] == [
        find_secrets_by_rules(text or "") for text in texts
    ]
    assert {f.kind for row in findings for f in row} == {"assign", "access", "hex"}


def test_redaction_preserves_key_names_and_merges_overlapping_findings(spark):
    texts = [
        f'é token = "{"ab" * 20}" end',
        "AKIA" + "0" * 30,
        "Nothing here.",
        "",
        None,
    ]
    expected = ['é token = "[REDACTED]" end', "[REDACTED]", *texts[2:]]
    assert scan(spark, SecretScanner().redact, texts * 2) == expected * 2


def test_weakly_supervised_model_detects_keys_missed_by_rules(spark):
    rng = random.Random(1)

    def wrap_in_prose(value):
        return f"{prose(rng, 12)} {value} {prose(rng, 5)}"

    train_texts = [wrap_in_prose(make_long_word(rng)) for _ in range(800)] + [
        wrap_in_prose("secret: abc123xyz")
    ] * 3
    scanner = SecretScanner.train(
        weak_label_findings(spark.createDataFrame(enumerate(train_texts), DOCS_SCHEMA))
    )
    keys = [make_random_key(rng) for _ in range(300)] + [
        make_long_word(rng) * 300 + make_random_key(rng) * 2
    ]
    texts = [
        wrap_in_prose(value)
        for value in keys + [make_long_word(rng) for _ in range(300)]
    ]
    findings = scan(spark, scanner.find, texts)
    detected = [
        [text[f.start : f.end] for f in row] for text, row in zip(texts, findings)
    ]
    assert (
        sum(matches == [key] for matches, key in zip(detected, keys)) >= 290
        and detected[300] == keys[300:]
    )
    assert not any(detected[301:])


def test_model_trains_on_small_corpus_without_candidates(spark):
    rng = random.Random(3)
    docs_df = spark.createDataFrame(
        [(i, prose(rng, 100)) for i in range(10)], DOCS_SCHEMA
    )
    scanner = SecretScanner.train(weak_label_findings(docs_df))
    values = [make_random_key(rng) for _ in range(100)] + [
        make_long_word(rng) for _ in range(100)
    ]
    texts = [f"{prose(rng, 12)} {value} {prose(rng, 5)}" for value in values]
    is_redacted = [
        value not in text
        for value, text in zip(values, scan(spark, scanner.redact, texts))
    ]
    assert sum(is_redacted[:100]) >= 90 and sum(is_redacted[100:]) <= 2


@pytest.mark.parametrize("script", ["sample", "hangul", "unspaced"])
def test_detects_unknown_keys_injected_into_scanned_table(
    spark, sample_dir, tmp_path, script
):
    rng = random.Random(4)

    def make_text(first_code_point, separator):
        alphabet = [chr(first_code_point + n) for n in range(500)]
        return separator.join(
            "".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(60)
        )

    texts = {
        "sample": pq.read_table(f"{sample_dir}/../sf0.1/documents.parquet")[
            "text"
        ].to_pylist,
        "hangul": lambda: [make_text(0xAC00, " ") for _ in range(2000)],
        "unspaced": lambda: [make_text(0x4E00, "") for _ in range(2000)],
    }[script]()
    injected = {}
    for doc_id in rng.sample(range(len(texts)), 100):
        offset = rng.randint(0, len(texts[doc_id]))
        key = make_random_key(rng)
        texts[doc_id] = f"{texts[doc_id][:offset]} {key} {texts[doc_id][offset:]}"
        injected[doc_id] = f"learned:{offset + 1}:{offset + 1 + len(key)}"
    docs_table = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(docs_table, tmp_path / "documents.parquet")
    findings = secret_findings(spark, str(tmp_path)).select("doc_id", "spans").collect()
    detected = {
        (doc_id, span)
        for doc_id, spans in findings
        for span in re.findall("learned[^,]+", spans)
    }
    assert (
        len(detected & injected.items()) >= 95 and len(detected - injected.items()) <= 5
    )


def test_fallback_to_rules_is_logged(spark, caplog):
    scanner = SecretScanner.train(
        spark.createDataFrame([("a ", "b", " c", True)], FINDINGS_SCHEMA)
    )
    assert scanner == SecretScanner() and "Only the rules apply" in caplog.text


def test_held_out_recall_and_calibration_with_context_dependent_labels(spark):
    rng = random.Random(2)
    secret_probs = {"Bearer ": 0.95, "commit ": 0.02, "value ": 0.5}

    def make_findings(n):
        contexts = rng.choices(list(secret_probs), k=n)
        return [
            (prefix, make_random_key(rng), None, rng.random() < secret_probs[prefix])
            for prefix in contexts
        ]

    edge_cases = [
        (None, None, None, True),
        ("a", "b", "c", None),
        (None, "", "é", False),
    ]
    scanner = SecretScanner.train(
        spark.createDataFrame(make_findings(6000) + edge_cases, FINDINGS_SCHEMA),
        recall=0.9,
    )
    held_out = make_findings(1500)
    contexts, _, _, is_secret = map(np.array, zip(*held_out))
    texts = [before + value for before, value, _, _ in held_out]
    flagged = np.array([bool(row) for row in scan(spark, scanner.find, texts)])
    assert flagged[is_secret].mean() == pytest.approx(0.9, abs=0.04)
    assert flagged[contexts == "commit "].mean() < 0.02
    all_candidates = scan(spark, replace(scanner, threshold=-np.inf).find, texts)
    predicted_probs = np.array([row[0].probability for row in all_candidates])
    for prefix, prob in secret_probs.items():
        assert predicted_probs[contexts == prefix].mean() == pytest.approx(
            prob, abs=0.08
        )


def test_empty_training_data_falls_back_to_rules(spark):
    assert (
        SecretScanner.train(weak_label_findings(spark.createDataFrame([], DOCS_SCHEMA)))
        == SecretScanner()
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = char_cnn.CharCnn(*(w.astype(float) for w in char_cnn.CharCnn.random(rng)))
    frames, _ = char_cnn.build_frames(
        [(b"key ", b"Zx81Qp0a", b" end"), (b"", b"ordinary", b".")]
    )
    labels = np.array([1.0, 0.0])
    for field, gradient in zip(network._fields, network.gradients(frames, labels)):
        direction = rng.standard_normal(gradient.shape)
        losses = []
        for step in (1e-7, -1e-7):
            perturbed = network._replace(
                **{field: getattr(network, field) + step * direction}
            )
            logits = perturbed._forward(frames)[0]
            losses.append(np.mean(np.logaddexp(0, logits) - labels * logits))
        assert (losses[0] - losses[1]) / 2e-7 == pytest.approx(
            (gradient * direction).sum(), rel=1e-4
        )
