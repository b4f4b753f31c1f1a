import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetpanel.llm import ragged
from fleetpanel.llm.words import Words, rolling_hashes
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.none() | st.text("abA \t\n\x0b\x0c\r\x00\x1f\x85\xa0é😀", max_size=40),
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in words_of(text)]
    assert words.spelled().to_pylist() == expected
    assert words.counts.tolist() == [len(words_of(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * offset + "y" + "x" * (299 - offset) for offset in range(300)]
    assert len(set(Words(pa.array(variants)).hashes().tolist())) == 300


def test_rolling_hash_is_independent_of_window_offset():
    hashes = Words(pa.array(["a b c a b c b a c"])).hashes()
    window_hashes = rolling_hashes(hashes, np.arange(7), 3).tolist()
    assert window_hashes[0] == window_hashes[3] and len(set(window_hashes)) == 6


def test_slice_by_weight_keeps_oversized_items():
    assert list(ragged.slice_by_weight(np.array([2, 2, 9, 0, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
