import random
from collections import Counter
from itertools import groupby, product
from math import exp, hypot, log

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetpanel.llm import ragged
from fleetpanel.llm.packing import hilbert_keys, pack_into_pieces, assemble_sequences
from fleetpanel.llm.queries import get_tokenizer_path
from fleetpanel.llm.tokenizing import TextTokenizer
from fleetpanel.llm.words import Words
from tests.llm.corpus import apply_random_edits, prose

DOCS_SCHEMA = "doc_id bigint, text string"
FRAGMENTS = [
    *"aST'' \n12!éİΣ٣\0\x85\xa0\u0301\x1c😀",
    "re",
    "'LL",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return TextTokenizer(get_tokenizer_path("word_bpe_49k.json"))


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_reference_tokenizer(tokenizer, texts):
    ids = ragged.to_lists(*tokenizer.encode(Words(pa.array(texts)))).to_pylist()
    assert tokenizer.word_ends and ids == [
        tokenizer.library.encode(text).ids for text in texts
    ]


def ids_of(row):
    return np.frombuffer(row.ids, "<u4").tolist()


def collect_sorted(pieces_df):
    return sorted(
        pieces_df.collect(), key=lambda piece: (piece.sequence_id, piece.offset)
    )


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_every_token_is_packed_exactly_once_without_gaps(spark, name):
    rng = random.Random(0)
    texts = [prose(rng, rng.randint(1, 300)) for _ in range(80)] + [prose(rng, 20_000)]
    texts += [
        None,
        "",
        " \n",
        "IT'S e\u0301 \u0301İ ΟΔΟΣ\xa0x\x1c 12 a<|endoftext|>b <|ENDOFTEXT|> \xa0",
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "No id.")]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS row", "2 AS ids"
    )
    pieces = collect_sorted(
        pack_into_pieces(
            docs_df, get_tokenizer_path(name), end_id=2, sequence_length=256
        )
    )

    position, reconstructed = 0, []
    for piece in pieces:
        assert divmod(position, 256) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length == len(ids_of(piece)) <= 256 - piece.offset
        position += piece.length
        if not piece.start:
            reconstructed.append([piece.doc_id, piece.doc_tokens])
        assert piece.start == len(reconstructed[-1]) - 2
        reconstructed[-1] += ids_of(piece)
    hf_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded = [
        (i, hf_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for i, text in rows
    ]
    assert Counter(map(tuple, reconstructed)) == Counter(
        (i, len(x) + 1, *x, 2) for i, x in encoded
    )


def test_documents_are_ordered_by_hilbert_key_of_their_projection(spark):
    rng = random.Random(2)
    texts = [prose(rng, rng.randint(1, 80)) for _ in range(150)] * 2 + [None, ""]

    def compute_hilbert_key(text):
        counts = Counter(Words(pa.array([text], pa.string())).hashes().tolist())
        weights = {word_hash: 1 + log(n) for word_hash, n in counts.items()}
        projection = [
            sum(
                x if word_hash >> 24 + axis & 1 else -x
                for word_hash, x in weights.items()
            )
            / max(hypot(*weights.values()), 1)
            for axis in range(4)
        ]
        return hilbert_keys(
            np.array([[int(32_767 / (1 + exp(-1.7 * x))) for x in projection]]), 15
        )[0]

    docs_df = spark.createDataFrame(enumerate(texts), DOCS_SCHEMA)
    pieces = collect_sorted(
        pack_into_pieces(
            docs_df, get_tokenizer_path("word_bpe_49k.json"), 2, sequence_length=64
        )
    )
    expected = sorted(range(len(texts)), key=lambda i: compute_hilbert_key(texts[i]))
    assert [piece.doc_id for piece in pieces if not piece.start] == expected


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    rng = random.Random(1)
    topics = [prose(rng, 300) for _ in range(10)]
    docs_df = spark.createDataFrame(
        [(i, apply_random_edits(rng, topics[i % 10], 3)) for i in range(200)],
        DOCS_SCHEMA,
    )
    path = get_tokenizer_path("word_bpe_49k.json")
    pieces = collect_sorted(pack_into_pieces(docs_df, path, 2))
    assert len(list(groupby(piece.doc_id % 10 for piece in pieces))) < 50
    assert pieces == collect_sorted(pack_into_pieces(docs_df.repartition(3), path, 2))


@pytest.mark.parametrize("n_words, n_pads", [(10, 5), (11, 0)])
def test_last_sequence_is_padded_unless_length_is_power_of_two(spark, n_words, n_pads):
    docs_df = spark.createDataFrame([(1, "a " * n_words)], DOCS_SCHEMA).coalesce(1)
    pieces_df = pack_into_pieces(
        docs_df, get_tokenizer_path("word_bpe_49k.json"), end_id=2, sequence_length=8
    )
    first, last = map(
        ids_of,
        sorted(assemble_sequences(pieces_df, 70_000, sequence_length=8).collect()),
    )
    assert len(first) == 8 and last == first[: n_words - 8] + [2] + [70_000] * n_pads


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_into_pieces(
            spark.createDataFrame([], DOCS_SCHEMA),
            get_tokenizer_path("word_bpe_49k.json"),
            2,
        ).count()
        == 0
    )
