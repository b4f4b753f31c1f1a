import random
from collections import Counter

import pytest

from fleetpanel.llm import exchange
from fleetpanel.llm.substrings import remove_repeated_passages
from tests.llm.corpus import apply_random_edits, prose, words_of

DOCS_SCHEMA = "doc_id bigint, text string"


def brute_force(rows, window):
    """Map each document ID to its words and the word indices removed by deduplication."""
    seen, result = set(), {}
    for doc_id, text in sorted(rows):
        words, removed = words_of(text), set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start : start + window])
            if passage in seen:
                removed.update(range(start, start + window))
            seen.add(passage)
        result[doc_id] = words, removed
    return result


@pytest.mark.parametrize("window", [1, 4, 20])
def test_removals_match_brute_force(spark, monkeypatch, window):
    monkeypatch.setattr(exchange, "SHARD_BYTES", 30_000)
    rng = random.Random(window)
    passage = prose(rng, 55)
    duplicate_text = prose(rng, 200)
    texts = [
        f"{prose(rng, rng.randint(0, 40))}\n{passage} {prose(rng, 9)}"
        for _ in range(60)
    ]
    texts += [duplicate_text] * 30 + [
        apply_random_edits(rng, duplicate_text, 4) for _ in range(30)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randint(0, 60))) for _ in range(40)]
    texts += [
        None,
        "",
        " \n",
        "la " * 100,
        f"{prose(rng, 100_000)} {passage}",
        passage.upper(),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force(rows, window)
    actual = remove_repeated_passages(
        spark.createDataFrame(rows, DOCS_SCHEMA), window
    ).collect()
    assert sorted(row.doc_id for row in actual) == sorted(expected)
    for row in actual:
        words, removed = expected[row.doc_id]
        assert words_of(row.text) == [
            w for i, w in enumerate(words) if i not in removed
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed))
        assert [i for span in row.removed for i in range(*span)] == sorted(removed)
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
        assert removed or row.text == dict(rows)[row.doc_id]


def test_skewed_ids_are_split_across_shards_preserving_order(spark, monkeypatch):
    monkeypatch.setattr(exchange, "SHARD_BYTES", 8_000)
    rng = random.Random(0)
    passages = [prose(rng, 12) for _ in range(40)]
    ids = [5] * 150 + [None] * 150 + [*range(60)]
    rows = [(i, f"{prose(rng, 9)} {rng.choice(passages)} {prose(rng, 9)}") for i in ids]
    rows += [(7, prose(rng, 30))] * 200
    docs_df = spark.createDataFrame(rng.sample(rows, len(rows)), DOCS_SCHEMA)

    sharded_df, _ = exchange.assign_shards_by_id(
        docs_df.selectExpr("nvl(doc_id, 99) id", "binary(text) text")
    )
    assert max(size for _, size in sharded_df.groupBy("shard").count().collect()) < 40

    rows.sort(key=lambda row: (row[0] is None, row[0], row[1].encode()))
    reference = brute_force([(n, text) for n, (_, text) in enumerate(rows)], 8)
    expected = [
        (doc_id, *(word for i, word in enumerate(words) if i not in removed))
        for (doc_id, _), (words, removed) in zip(rows, reference.values())
    ]
    actual = remove_repeated_passages(docs_df, 8).collect()
    assert Counter((row.doc_id, *words_of(row.text)) for row in actual) == Counter(
        expected
    )


def test_handles_duplicate_and_null_ids_and_preserves_extra_columns(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (None, " x\ta b c\n\ny"),
        (2, "z a"),
        (3, "b c z"),
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr(
        "7 AS shard",
        "*",
        "'r' AS row",
        "0 AS n_words",
        "timestamp'2024-03-10 02:30:00Z' AS `a.b`",
    )
    deduped_df = remove_repeated_passages(docs_df, 3)
    assert deduped_df.columns == [
        *docs_df.drop("n_words").columns,
        "n_words",
        "n_removed",
        "removed",
    ]
    actual = deduped_df.collect()
    assert {(r.doc_id, r.text) for r in actual} == {
        (1, "a b c"),
        (1, ""),
        (None, " x\ty"),
        *rows[3:],
    }
    assert {(r.shard, r.row, r["a.b"]) for r in actual} == {
        (7, "r", docs_df.first()["a.b"])
    }


def test_removed_span_does_not_end_inside_inseparable_match(spark):
    texts = [
        "é a b key: one x",
        "a b key: two y",
        "c d key : 3",
        "c d key :  4 z",
        "c d key x",
    ]
    docs_df = spark.createDataFrame([*enumerate(texts), (9, None)], DOCS_SCHEMA)
    actual = sorted(
        remove_repeated_passages(docs_df, 3, inseparable=r"key *: *\w+").collect()
    )
    assert [row.text for row in actual] == [texts[0], "y", texts[2], "z", "x", None]
    assert [row.n_removed for row in actual] == [0, 4, 0, 5, 3, 0]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(spark.createDataFrame([], DOCS_SCHEMA)).count() == 0
