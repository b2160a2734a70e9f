"""The Merkle manifest against a plain recursive tree."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from medledger.llm import merkle


def plain_digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values) -> str:
    return plain_digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[str]]:
    """The root, and for each node its siblings up to the root, joined."""
    proofs, places, level = [""] * len(nodes), list(range(len(nodes))), nodes
    while len(level) > 1:
        for i, place in enumerate(places):
            proofs[i] += "".join(level[j] for j in range(place - place % 2, min(place - place % 2 + 2, len(level))) if j != place)
        level = [plain_digest(*level[j : j + 2]) for j in range(0, len(level), 2)]
        places = [place // 2 for place in places]
    return level[0], proofs


def manifest(df):
    leaf = merkle.leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))
    return merkle.build_manifest(df.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), leaf.alias("leaf"), F.struct("doc_id").alias("row")))


@pytest.mark.parametrize("copies", [1, 40])
def test_manifest_equals_a_plain_tree(spark, documents, copies):
    # with 40 copies under new keys a group needs several blocks, and its last block is not full
    df = documents.withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(copies)))).selectExpr("doc_id * 100 + n as doc_id", "text", "lang", "1 as position", "2 as tree")
    rows = df.where("length(text) < 9999 or text is null").collect()
    groups = defaultdict(list)
    for r in rows:
        groups[r.lang].append((r.doc_id is not None, r.doc_id or 0, plain_leaf(r.doc_id, r.lang, r.text)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf for *_, leaf in sorted(groups[g])]) for g in names}
    root, last = plain_tree([trees[g][0] for g in names])
    want = Counter((leaf, trees[g][0], root, plain_digest(proof + last[i])) for i, g in enumerate(names) for (*_, leaf), proof in zip(sorted(groups[g]), trees[g][1]))
    found = manifest(df.where("length(text) < 9999 or text is null")).select("*", merkle.proof_digest(F.col("proof")).alias("digest"), merkle.folded_root(F.col("leaf"), F.col("proof")).alias("folded"),
                                                                           merkle.folded_root(merkle.digest(F.col("leaf")), F.col("proof")).alias("changed")).collect()
    assert Counter((r.leaf, r.subroot, r.root, r.digest) for r in found) == want
    assert all(r.folded == r.root != r.changed for r in found)
    assert copies == 1 or max(map(len, groups.values())) > 3 * merkle.BLOCK


def test_one_row_is_its_own_root_and_no_rows_have_none(spark, nothing):
    (only,) = manifest(spark.createDataFrame([(None, "a", None)], "doc_id long, text string, lang string")).collect()
    assert only.leaf == only.subroot == only.root == plain_leaf(None, None, "a") and only.proof == []
    assert manifest(nothing).count() == 0
