import hashlib
import random
import zlib
from math import inf, nan

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from fleetpanel.llm import queries
from fleetpanel.llm.definitions import get_query_sql
from tests.compare import assert_same_rows
from tests.llm.corpus import prose
from tests.llm.test_secret_scan import find_secrets_by_rules
from tests.llm.test_whitening import assert_equal_up_to_signs, reference_whitening


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    """Copy the sample tables to a temp directory, adding synthetic null, empty and extreme rows."""
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        None,
        None,
        "",
        " \n\t",
        "😀\0",
        "x" * 50_000,
        prose(random.Random(0), 30_000),
    ]
    vectors = [
        None,
        [0.0] * 64,
        [nan] * 64,
        [inf] * 64,
        [None] * 64,
        [500.0] + [0.0] * 63,
    ]
    urls = [None, "", "://", "a" * 9999]
    edge_case_rows = {
        "documents": [{"doc_id": -n, "text": text} for n, text in enumerate(texts, 1)],
        "embeddings": [
            {"vec_id": -50 * n, "embedding": x} for n, x in enumerate(vectors, 1)
        ],
        "labels": [
            {"doc_id": -1, "quality": 1},
            {"doc_id": -3},
            {"doc_id": -99, "toxic": 1},
        ],
        "pages": [{"page_id": -n, "url": url} for n, url in enumerate(urls, 1)],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(f"{sample_dir}/{name}.parquet")
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(corpus_dir):
    rows = pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] or "" for row in rows}


@pytest.mark.parametrize(
    "name",
    [
        "shingle_components",
        "repeated_passages",
        "nearest_vectors",
        "filter_interactions",
        "common_lines",
    ],
)
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings", "labels"):
            connection.register(table, pq.read_table(f"{corpus_dir}/{table}.parquet"))
        expected = connection.sql(get_query_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, corpus_dir).toArrow(), expected)


def test_whitened_components_match_full_eigendecomposition(spark, corpus_dir):
    rows = (
        pq.read_table(f"{corpus_dir}/embeddings.parquet").sort_by("vec_id").to_pylist()
    )
    rows = [row for row in rows if np.isfinite(np.array(row["embedding"], float)).all()]
    x = (
        np.floor(1024 * np.array([row["embedding"] for row in rows])).astype(int)
        + 100_000
    )
    actual = queries.whitened_components(spark, corpus_dir).toPandas()
    actual = actual.pivot(index="vec_id", columns="component")
    expected, variance_ratios = reference_whitening(x, 8)
    assert actual.index.tolist() == [row["vec_id"] for row in rows]
    assert_equal_up_to_signs(
        actual["whitened"][[*range(1, 9)]].to_numpy(), expected, 1e-6
    )
    assert np.allclose(actual["explained"], variance_ratios, rtol=1e-8, atol=0)
    assert (
        actual["deviation"][8].tolist()
        == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    )
    assert (actual["n"] == len(x)).all(axis=None) and (
        actual["identity_error"] < 1e-9
    ).all(axis=None)


def test_every_document_and_page_gets_a_verdict(spark, corpus_dir, texts):
    keep = dict(
        queries.document_quality(spark, corpus_dir).select("doc_id", "keep").collect()
    )
    assert keep.keys() == texts.keys() and not any(
        keep[i] for i in texts if not texts[i].strip()
    )
    pages = queries.url_verdicts(spark, corpus_dir).toPandas().set_index("page_id")
    assert len(pages) == pq.read_metadata(f"{corpus_dir}/pages.parquet").num_rows
    assert pages["verdict"].isin(["allow", "block"]).all()
    assert (pages.loc[[-1, -2, -3, -4], ["host", "path"]] == "").all(axis=None)


@pytest.mark.parametrize(
    "name", ["whitened_components", "filter_interactions", "common_lines"]
)
def test_empty_input_returns_no_rows(spark, corpus_dir, tmp_path, name):
    for table in ("documents", "embeddings", "labels"):
        schema = pq.read_schema(f"{corpus_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert getattr(queries, name)(spark, str(tmp_path)).collect() == []


def test_token_digests_match_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("byte_bpe_50k.json"))
    encoded = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    assert sorted(queries.token_round_trip(spark, corpus_dir).collect()) == sorted(
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(texts[i]))
        for i, ids in encoded.items()
    )


def test_piece_checksums_match_reference_tokenizer(spark, corpus_dir, texts):
    tokenizer = Tokenizer.from_file(queries.get_tokenizer_path("word_bpe_49k.json"))
    encoded = {
        i: np.array([*tokenizer.encode(text).ids, 2], "<u4")
        for i, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(map(len, encoded.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            encoded[piece.doc_id][piece.start :][: piece.length]
        )


def test_secret_digests_match_reference_regexes(spark, corpus_dir, texts):
    findings = queries.secret_findings(spark, corpus_dir).collect()
    assert sorted(row.doc_id for row in findings) == sorted(texts)
    for row in findings:
        spans = [
            ":".join(map(str, span))
            for span in find_secrets_by_rules(texts[row.doc_id])
        ]
        assert row.base_sha256 == sha256(",".join(spans))
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(spans) <= set(row.spans.split(","))
    assert sum("learned" in row.spans for row in findings) <= len(findings) // 50
