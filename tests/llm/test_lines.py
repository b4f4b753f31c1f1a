import random
from collections import Counter, defaultdict

import pytest

from fleetpanel.llm import lines
from fleetpanel.llm.lines import remove_common_lines
from fleetpanel.sources import scratch
from tests.llm.corpus import get_executed_plan, prose

DOCS_SCHEMA = "doc_id bigint, text string"
NOTICE = "All rights reserved by nobody"


def brute_force(rows, min_length=20, min_documents=3):
    def normalize(line):
        return line.encode().strip().lower().decode()

    doc_ids_by_line, result = defaultdict(set), []
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    for doc_id, text in rows:
        doc_lines = (text or "").split("\n")
        dropped = [
            n
            for n, line in enumerate(map(normalize, doc_lines))
            if len(line) >= min_length
            and len(doc_ids_by_line[line]) >= min_documents
            and doc_id != max(doc_ids_by_line[line])
        ]
        cleaned_text = text and "\n".join(
            doc_lines[n] for n in sorted({*range(len(doc_lines))} - {*dropped})
        )
        result.append((doc_id, cleaned_text, len(doc_lines), len(dropped), dropped))
    return sorted(result)


@pytest.mark.parametrize("limits", [(20, 3), (1, 2)])
def test_removals_match_brute_force(spark, monkeypatch, limits):
    monkeypatch.setattr(lines, "SHARE_LINES", 40)
    rng = random.Random(0)
    pool = [prose(rng, rng.randint(1, 8)) for _ in range(300)] + [NOTICE] * 100
    pool += [
        "",
        " ",
        "😀" * 19,
        "😀" * 20,
        "é" * 20,
        "É" * 20,
        f"\xa0{NOTICE}",
        f"\x1f{NOTICE}",
    ] * 3

    def make_line():
        content = rng.choice([str, str, str.upper])(rng.choice(pool))
        return rng.choice(["", " \t"]) + content + rng.choice(["", "\r", "\x0b\x0c "])

    texts = [
        "\n".join(make_line() for _ in range(rng.randint(1, 9))) for _ in range(200)
    ]
    texts += [
        None,
        "",
        "\n",
        "only this document repeats this line\n" * 5,
        " " * 300_000 + NOTICE,
    ]
    texts.append(
        "".join(f"line {n} of a very long text\n{NOTICE}\n" for n in range(30_000))
    )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    actual = remove_common_lines(
        spark.createDataFrame(rows, DOCS_SCHEMA), *limits
    ).collect()
    assert sorted(actual) == brute_force(rows, *limits)


def test_handles_null_and_duplicate_ids_and_preserves_extra_columns(spark):
    two_doc_line = "a line that is in two documents only"
    rows = [
        (1, two_doc_line),
        (1, two_doc_line),
        (None, two_doc_line),
        (None, f"{two_doc_line}\n{NOTICE}"),
    ]
    rows += [(2, f"{NOTICE}\nx"), *[(2, f"y\n{NOTICE}")] * 2, *[(3, NOTICE)] * 2]
    extra_columns = [
        f"7 AS `{name}`"
        for name in ("id", "rest", "lines", "version", "a.b", "n_lines")
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA).selectExpr(*extra_columns, "*")
    result_df = remove_common_lines(docs_df)
    assert result_df.columns == [
        *docs_df.drop("n_lines").columns,
        "n_lines",
        "n_dropped",
        "dropped",
    ]
    expected = [
        *rows[:3],
        (None, two_doc_line),
        (2, "x"),
        (2, "y"),
        (2, "y"),
        *rows[-2:],
    ]
    assert Counter(row[:7] for row in result_df.collect()) == Counter(
        (7,) * 5 + row for row in expected
    )


def test_empty_input_returns_no_rows_and_plans_have_no_python_udfs(spark, monkeypatch):
    plans, original_write = [], scratch._written
    monkeypatch.setattr(
        scratch,
        "_written",
        lambda df, path: plans.append(get_executed_plan(df))
        or original_write(df, path),
    )
    result_df = remove_common_lines(
        spark.range(0).selectExpr("id AS doc_id", "string(id) AS text")
    )
    assert result_df.isEmpty() and plans
    assert not any(
        keyword in plan
        for plan in [*plans, get_executed_plan(result_df)]
        for keyword in ("Python", "Arrow")
    )
