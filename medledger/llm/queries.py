"""The corpus operators applied to the tables of a folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.llm import byte_pairs, language, licenses, merkle, mixing, nearest, passages, quality, secrets, sharding, simhash, vector_groups, whitening
from medledger.sources.tables import parquet_scan

VOCABULARY = "byte_bpe_50k.tiktoken"


def vocabulary_path() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest vectors of every vector whose id is divisible by 100."""
    return nearest.nearest_neighbours(parquet_scan(spark, f"{root}/embeddings.parquet"), F.col("vec_id") % 100 == 0)


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence names and sentences in every document."""
    return licenses.scan_licenses(parquet_scan(spark, f"{root}/documents.parquet").select("doc_id", "text")).drop("text")


def token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and round-trip digests of every document."""
    return byte_pairs.token_digests(parquet_scan(spark, f"{root}/documents.parquet").select("doc_id", "text"), vocabulary_path())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document, learned from four fifths of the labelled ones."""
    held_out = language.is_held_out("doc_id", 5, 0)
    documents = parquet_scan(spark, f"{root}/documents.parquet").select("doc_id", "text", held_out.alias("held_out"))
    labels = parquet_scan(spark, f"{root}/labels.parquet").select("doc_id", "quality")
    network = quality.train_quality_network(documents.where("not held_out").join(labels, "doc_id"))
    scored = quality.score_quality(documents, network, drop_text=True)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mixing.mix_sources(parquet_scan(spark, f"{root}/documents.parquet")).drop("content")


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(parquet_scan(spark, f"{root}/documents.parquet"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The place of every document in 16 shards of near equal bytes."""
    placed = sharding.shard_rows(parquet_scan(spark, f"{root}/documents.parquet"))
    return placed.withColumns({"law": F.lit("bytes"), "grown_shard": F.lit(None).cast("int")}).select("doc_id", "size", "text_crc32", "law", F.col("shard").cast("int").alias("shard"), "slot", "grown_shard")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.scan_secrets(parquet_scan(spark, f"{root}/documents.parquet").select("doc_id", "text"), drop_text=True)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of the labelled ones."""
    documents = parquet_scan(spark, f"{root}/documents.parquet").select("doc_id", "text", "lang")
    held_out = language.is_held_out("doc_id", 3, 1)
    model = language.train_language_model(documents.where(~held_out))
    found = language.identify_language(documents.select("doc_id", "text", held_out.alias("held_out")), model, drop_text=True)
    return found.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and near-duplicate group of every vector, within equal labels."""
    return vector_groups.group_similar_vectors(parquet_scan(spark, f"{root}/embeddings.parquet"))


def document_proofs(documents: DataFrame) -> DataFrame:
    """The manifest of all documents, one tree per language, and which documents still fit it.

    ``documents`` also has ``found_n_chars``, the value found now in the place of ``n_chars``. A document is verified
    if its leaf as found leads to the root through the siblings of its proof.
    """
    values = {c: F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")}
    found = values | {"n_chars": F.col("found_n_chars")}
    changed = ~F.col("found_n_chars").eqNullSafe(F.col("n_chars"))
    row = F.struct("doc_id", F.when(changed, merkle.leaf_digest(*found.values())).alias("changed_leaf"))
    manifest = merkle.build_manifest(documents.select(F.col("lang").alias("group"), F.col("doc_id").alias("key"), merkle.leaf_digest(*values.values()).alias("leaf"), row.alias("row")))
    folded = merkle.folded_root(F.coalesce("row.changed_leaf", "leaf"), F.col("proof"))
    checked = manifest.select("row.doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof_sha256"), folded.alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's first 8 whitened components."""
    whitened = whitening.whiten_vectors(parquet_scan(spark, f"{root}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.expr("try_cast(deviation as bigint)"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes and more that stand elsewhere too."""
    return passages.cut_repeated_passages(parquet_scan(spark, f"{root}/documents.parquet"))
