"""Small made-up documents and vectors with odd rows, shared by the tests of this folder."""

from __future__ import annotations

import random

WORDS = "river stone window paper garden quiet morning letter bridge copper silver window market cloud harbour lamp".split()


def invented_text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", "ing"]) for _ in range(words))


def documents() -> list[tuple]:
    """(doc_id, text, lang, source): nulls, empty and blank texts, copies, near copies, a long text, repeated rows."""
    rows = [(i, invented_text(i, 30 + i), "en", f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, rows[3][1], "en", "s0") for i in range(25)]  # copies
    long = invented_text(77, 400)
    rows += [(200 + i, long.replace("river", "RIVER") + f" end{i}", "en", "s1") for i in range(12)]  # near copies
    rows += [(300, None, "en", "s0"), (301, "", None, None), (302, " \n\t ", "en", None), (303, "Ünïcode – ß 中文 😀", "de", ""), (304, "one", "en", "s2"), (None, "a row without a key", "en", "s3")]
    rows += [(305, "x" * 50_000, "en", "s2"), (306, invented_text(9, 20_000), "en", "s1")]
    return rows + [rows[5], rows[5]]  # repeated rows


DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


def vectors() -> list[tuple]:
    """(vec_id, embedding, label): clusters, copies, ties, and vectors that take no part."""
    rng = random.Random(3)
    rows: list[tuple] = [(i, [rng.gauss(0, 1) for _ in range(8)], i % 3) for i in range(300)]
    centre = [rng.gauss(0, 1) for _ in range(8)]
    rows += [(400 + i, [x + rng.gauss(0, 0.04) for x in centre], 1) for i in range(150)]
    rows += [(600 + i, rows[7][1], 1) for i in range(20)]
    nan, inf = float("nan"), float("inf")
    odd = [None, [0.0] * 8, [nan] + [1.0] * 7, [inf] + [1.0] * 7, [None] + [1.0] * 7, []]
    rows += [(700 + i, v, 1) for i, v in enumerate(odd)]
    return rows + [(800, rows[7][1], None), (900, [1e-30] * 8, 2), (1000, [1e30] * 8, 2), (7, rows[7][1], 1)]


VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"
