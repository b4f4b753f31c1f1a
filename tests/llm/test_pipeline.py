import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetpanel.llm.queries import get_tokenizer_path
from fleetpanel.sources.scratch import materialize
from tests.llm.corpus import apply_random_edits, prose
from tests.llm.test_quality import make_corrupted_text

DOCS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
RNG = random.Random(0)
CLEAN_TEXTS = [prose(RNG, RNG.randint(150, 300)) for _ in range(60)]
PASSAGE = prose(RNG, 60)
# The password is a dummy test value.
INJECTED_CASES = {
    100: (CLEAN_TEXTS[0], None),
    101: (apply_random_edits(RNG, CLEAN_TEXTS[1], 1), None),
    102: (f"{PASSAGE} {CLEAN_TEXTS[57]}", f"{PASSAGE} {CLEAN_TEXTS[57]}"),
    103: (f"{PASSAGE} {CLEAN_TEXTS[58]}", CLEAN_TEXTS[58]),
    104: (
        f"{CLEAN_TEXTS[59]} password: hunter22",
        f"{CLEAN_TEXTS[59]} password: [REDACTED]",
    ),
    105: (None, None),
}
CASES = {i: (text, text) for i, text in enumerate(CLEAN_TEXTS[:57])} | INJECTED_CASES
CASES |= {i: (make_corrupted_text(RNG), None) for i in range(200, 240)}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = [
        {
            "doc_id": i,
            "text": text,
            "lang": "en",
            "source": f"s{i % 3}",
            "n_chars": len(text or ""),
        }
        for i, (text, _) in CASES.items()
    ]
    labels = [
        {"doc_id": i, "quality": int(i < 200)} for i in [*range(40), *range(200, 230)]
    ]
    for name, rows in {"documents": docs, "labels": labels}.items():
        pq.write_table(pa.Table.from_pylist(rows), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_cleans_injected_cases_and_packs_clean_documents_unchanged(
    spark, data_dir
):
    tokens_by_doc = {}
    for piece in sorted(corpus_pipeline.run(spark, data_dir).collect()):
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    assert tokens_by_doc == {
        i: [*hf_tokenizer.encode(expected).ids, 2]
        for i, (_, expected) in CASES.items()
        if expected
    }


def test_password_does_not_leak_when_its_keyword_is_in_a_repeated_passage(
    spark, data_dir
):
    # These dummy passwords are plain words, detectable only by the preceding "password:" keyword.
    passwords = ["hunter", "letmein", "sesame", "swordfish"]
    boilerplate = prose(RNG, 25)
    rows = [
        (
            i,
            f"{CLEAN_TEXTS[i]} {boilerplate} password: {password} {CLEAN_TEXTS[i + 4]}",
            "en",
            "s0",
            0,
        )
        for i, password in enumerate(passwords)
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    for _, stage in corpus_pipeline.STAGES[2:]:
        docs_df = materialize(stage(spark, docs_df, data_dir))
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    decoded = [""] * 4
    for piece in sorted(docs_df.collect()):
        decoded[piece.doc_id] += hf_tokenizer.decode(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    normalized = ["".join(filter(str.isalpha, text)).lower() for text in decoded]
    assert not any(password in text for password, text in zip(passwords, normalized))
    assert "redacted" in normalized[0] and min(map(len, normalized)) > 1000


def test_packing_handles_edge_case_rows_and_drops_extra_columns(spark, data_dir):
    texts = [
        (None, CLEAN_TEXTS[0]),
        (1, None),
        (2, ""),
        *[(3, CLEAN_TEXTS[1])] * 2,
        (4, " ".join(CLEAN_TEXTS)),
    ]
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in texts], DOCS_SCHEMA
    )
    docs_df = docs_df.selectExpr(
        "*", "7 AS ids", "7 AS start", "7 AS sequence_id", "7 AS `a.b`"
    )
    pieces_df = corpus_pipeline.pack_sequences(spark, docs_df, data_dir)
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path("word_bpe_49k.json"))
    expected = Counter()
    for doc_id, text in texts:
        expected[doc_id] += len(hf_tokenizer.encode(text or "").ids) + 1
    assert dict(pieces_df.groupBy("doc_id").sum("length").collect()) == expected
    assert "a.b" not in pieces_df.columns


@pytest.mark.parametrize(
    "name, kept",
    [
        ("quality", [3, 3, 4]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("repeated_passages", [0, 1, 2, 3, 4]),
        ("secrets", [0, 1, 2, 3, 3, 4]),
    ],
)
def test_stages_handle_edge_case_rows_and_preserve_extra_columns(
    spark, data_dir, name, kept
):
    texts = [
        (None, CLEAN_TEXTS[0]),
        (1, None),
        (2, ""),
        (3, CLEAN_TEXTS[1]),
        (3, CLEAN_TEXTS[1]),
    ]
    texts.append((4, " ".join(CLEAN_TEXTS[2:])))
    docs_df = spark.createDataFrame(
        [(*row, None, None, None) for row in texts], DOCS_SCHEMA
    )
    conflicting_columns = [
        "keep",
        "row",
        "turn",
        "rest",
        "n_words",
        "component_id",
        "a.b",
    ]
    docs_df = docs_df.selectExpr(
        *(f"7 AS `{column}`" for column in conflicting_columns), "*"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, data_dir)
    assert result_df.dtypes == docs_df.dtypes
    rows = result_df.collect()
    assert sorted(row.doc_id or 0 for row in rows) == kept
    assert all((row.doc_id, row.text) in texts and set(row[:7]) == {7} for row in rows)


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert (
            stage(spark, spark.createDataFrame([], DOCS_SCHEMA), data_dir).collect()
            == []
        )
