"""Small tables that tests of this folder build."""

from __future__ import annotations

import random

import pytest


@pytest.fixture
def invented_docs():
    """Invented documents with copies, near copies, shared passages, repeats inside one text and odd rows."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]

    def words(n: int) -> list[str]:
        return rng.choices(vocabulary, k=n)

    passage = words(40)
    texts: list[str | None] = [None, "", " \n\t ", "one", "a " * 90, " ".join(passage)]
    for i in range(40):
        own = words(rng.randint(1, 200))
        if i % 3 == 0:
            at = rng.randint(0, len(own))
            own[at:at] = passage[rng.randint(0, 15) :]
        if i % 5 == 0:
            own += ["É ç,"] + own[:60]
        texts.append("  ".join(own) + "\n" * (i % 2))
    for i in range(12):
        copy = texts[10 + i].split()
        if i % 2:
            copy[len(copy) // 2 : len(copy) // 2 + 1] = ["changed"]
        texts.append(" ".join(copy))
    texts.append(" ".join(words(5000)))
    return [(i, text) for i, text in enumerate(texts)]


@pytest.fixture
def confusable_words():
    """Invented words that every polynomial hash modulo 2^64 confuses: Thue-Morse sequences of two letters."""
    one, two = "a", "b"
    for _ in range(11):
        one, two = one + two, two + one
    return [one, two]
