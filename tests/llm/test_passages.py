"""Repeated passages against a plain search of every string; all texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from medledger.llm import passages
from rows import invented_text


@pytest.mark.parametrize("letters, size", [(2, 1), (2, 2), (1, 40), (2, 333), (3, 334), (90, 335), (256, 3000)])
def test_suffix_order_is_the_sorted_order(letters, size):
    rng = np.random.default_rng(size)
    data = rng.integers(0, letters, size).astype(np.uint8)
    text = data.tobytes()
    assert passages.suffix_order(data.astype(np.int64) + 1).tolist() == sorted(range(size), key=lambda i: text[i:])


def plain_cuts(texts: list[str | None], length: int) -> list[tuple]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    out = []
    for t in data:
        covered = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                covered[i : i + length] = b"\1" * length
        left = bytes(c for c, gone in zip(t, covered) if not gone)
        spans = len([run for run in bytes(covered).split(b"\0") if run])
        out.append((len(t), sum(covered), spans, hashlib.sha256(left).hexdigest(), left))
    return out


def odd_texts() -> list[str | None]:
    """Copies, near copies, passages with other surroundings, repeats within a text, periodic and non-ASCII texts."""
    rng = random.Random(4)
    shared = invented_text(500, 90)
    texts: list[str | None] = [invented_text(i, 60 + 3 * i) for i in range(30)] + [None, "", "short", "a" * 900, "ab" * 700, "é😀" * 300]
    texts += [texts[9], texts[9], texts[12]]
    texts += [invented_text(600 + i, 20 + i) + shared[rng.randrange(200) :] + invented_text(700 + i, 9) for i in range(25)]
    texts += [shared + " and again " + shared, texts[20][:399], texts[21][5:405], texts[22][:400] + "!" + texts[22][1:401]]
    near = texts[29]
    for _ in range(6):
        at = rng.randrange(len(near))
        near = near[:at] + "#" + near[at + 1 :]
        texts.append(near)
    return texts


@pytest.mark.parametrize("class_bytes", [passages.CLASS_BYTES, 5000])
def test_cuts_equal_a_search_of_every_string(spark, monkeypatch, class_bytes):
    monkeypatch.setattr(passages, "CLASS_BYTES", class_bytes)
    texts = odd_texts()
    ids = [None if i == 3 else i // 2 if i < 8 else i for i in range(len(texts))]
    rows = [*zip(ids, texts), (ids[11], texts[11])]  # a repeated row
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as h1", "2 as copies", "3 as start").repartition(3)
    got = passages.cut_repeated_passages(df, with_text=True).collect()
    want = plain_cuts([t for _, t in rows], 400)
    assert sum(removed > 0 for _, removed, *_ in want) > 30
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256, bytes(r.kept)) for r in got) == Counter((i, *w) for (i, _), w in zip(rows, want))


def test_an_empty_table_has_no_cuts(nothing):
    assert passages.cut_repeated_passages(nothing).count() == 0


def test_long_texts_are_cut_in_blocks_and_classes_sorted_in_turns(monkeypatch):
    texts = [t.encode() for t in odd_texts() if t and len(t) >= 400]

    def repeated() -> list[tuple]:
        cutter = passages.Cutter(400, 128)
        runs = [(no, *piece) for no, text in enumerate(texts) for block in cutter.pieces(text) for piece in zip(*block)]
        for no, text in enumerate(texts):
            own = [(start, count) for n, _, _, start, count in runs if n == no]
            assert sum(count for _, count in own) == len(text) - 399 and own == sorted(own)
        table = pa.table({"text_no": [r[0] for r in runs], "part": [r[1] for r in runs], "start": pa.array([r[3] for r in runs], pa.int32()),
                          "text": [texts[r[0]][r[3] : r[3] + r[4] + 399] for r in runs]})
        found = passages.compare_bucket(table, 400).to_pylist()
        return sorted({(r["text_no"], r["start"] + i) for r in found for i in range(r["strings"])})

    whole = repeated()
    monkeypatch.setattr(passages, "BYTES_AT_ONCE", 700)
    monkeypatch.setattr(passages, "MOST_SORTED", 20_000)
    assert repeated() == whole and len(whole) > 1000
