"""Synthetic text generators and reference implementations shared across tests."""

import random
import re

SYLLABLES = "ka to mi ren sol vé dü ña th er on ing ble ou".split()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def prose(rng: random.Random, n: int) -> str:
    words = random_words(rng, n)
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n, 9)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + 1] = random_words(rng, rng.randint(0, 2))
    return " ".join(words)


def connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {i: {i} for i in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {i: min(component) for i, component in components.items()}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
