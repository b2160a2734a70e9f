"""The corpus pipeline and the registered corpus jobs, on made-up and on odd tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from medledger.llm import queries, secrets


@pytest.fixture(scope="module")
def folder(documents, tmp_path_factory):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    path = str(tmp_path_factory.mktemp("corpus"))
    table = documents.withColumn("n_chars", F.length("text").cast("long")).selectExpr("*", "7 as id", "8 as content", "9 as __id", "'x' as row", "cast(null as int) as score")
    # the credential is made up for the test
    table = table.withColumn("text", F.when((F.col("doc_id") % 10 == 1) & (F.length("text") > 100), F.concat("text", F.lit(' password = "hunter2hunter2"'))).otherwise(F.col("text")))
    table.write.parquet(f"{path}/documents.parquet")
    return path


def test_every_stage_acts_on_what_the_one_before_kept(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, [docs]
    for _, stage in corpus_pipeline.STAGES:
        kept.append(stage(spark, kept[-1], folder).cache())
    start, known, distinct, masked, mixed, tokens = kept
    assert all(df.columns == columns for df in kept[:-1])
    assert {r.doc_id for r in start.collect()} - {r.doc_id for r in known.collect()} >= {300, 301, 302}  # without letters
    ids = Counter(r.doc_id for r in distinct.collect())
    assert max(ids.values()) == 1 and not set(ids) & set(range(100, 125)) - {101, 111, 121} and len(set(ids) & set(range(200, 212))) < 12
    assert masked.count() == distinct.count() and masked.where("text like '%hunter2%'").count() == 0 < masked.where("text like '%[secret]%'").count()
    assert set(mixed.select("doc_id").distinct().collect()) <= set(masked.select("doc_id").collect())
    assert tokens.count() == mixed.count() and tokens.where("not is_reversible or n_tokens = 0").count() == 0


def test_the_pipeline_runs_on_whole_and_empty_tables(spark, folder, tmp_path):
    result = corpus_pipeline.run(spark, folder)
    assert result.count() > 20 and {"ids", "n_tokens", "is_reversible"} <= set(result.columns)
    spark.read.parquet(f"{folder}/documents.parquet").where("false").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_models_hold_out_their_folds(spark, odd):
    ids = [r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()]

    def fold(key, folds: int) -> int | None:
        return None if key is None else zlib.crc32(str(key).encode()) % folds

    quality = queries.document_quality(spark, odd).collect()
    assert Counter((r.doc_id, r.held_out) for r in quality) == Counter((i, fold(i, 5) == 0) for i in ids)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in quality)
    languages = queries.document_languages(spark, odd).collect()
    assert Counter((r.doc_id, r.held_out) for r in languages) == Counter((i, fold(i, 3) == 1) for i in ids)


def test_whitening_and_manifest_jobs_cover_their_tables(spark, odd):
    documents = spark.read.parquet(f"{odd}/documents.parquet")
    proofs = queries.document_proofs(documents.withColumn("found_n_chars", F.when(F.col("doc_id") == 7, -1).otherwise(F.col("n_chars")))).collect()
    assert len(proofs) == documents.count() and {r.doc_id for r in proofs if not r.verified} == {7}
    whitened = queries.whitened_vectors(spark, odd)
    assert whitened.groupBy("component").count().select("count").distinct().count() == 1


def test_base_secrets_equal_a_plain_search(spark, odd):
    rows = secrets.scan_secrets(spark.read.parquet(f"{odd}/documents.parquet").select("text").withColumn("own", F.col("text")), drop_text=True).collect()
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    found = Counter()
    for r in rows:
        text = r.own or ""
        want = (sum(len(m[2]) >= 6 for m in assign.finditer(text)), sum(len(m[0]) >= 20 for m in re.finditer("AKIA[A-Z0-9]+", text)), sum(len(m[0]) >= 24 for m in re.finditer("[0-9a-f]+", text)))
        assert (r.n_assign, r.n_access, r.n_hex) == want
        found.update(dict(zip(("assign", "access", "hex"), want)))
    assert sum(found.values()) > 10
