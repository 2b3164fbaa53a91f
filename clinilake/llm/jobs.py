"""The operators as jobs over a folder of tables: ``job(spark, source_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clinilake.llm import (
    centroids, embedding_links, license_scan, merkle, ngram_join, personal_data, quality, quality_rules, search, secret_scan, source_mix, tokens, warc,
)

#: One document of so many is a query of the search job.
QUERY_STEP = 100


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_file() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.personal_data_report(_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share most of their five-word sequences."""
    return ngram_join.ngram_jaccard_groups(_table(spark, source_dir, "documents"))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Digests of every document's token ids, and of the text decoded from them."""
    return tokens.encoding_report(_table(spark, source_dir, "documents"), vocabulary_file())


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document a mix of all sources by weight takes."""
    return source_mix.mix_report(_table(spark, source_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings of one label that point the same way."""
    return embedding_links.embedding_groups(_table(spark, source_dir, "embeddings"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality scores of every document, learned from the labelled ones."""
    return quality.quality_report(_table(spark, source_dir, "documents"), _table(spark, source_dir, "labels"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back."""
    return warc.archive_report(_table(spark, source_dir, "pages"))


def license_marks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.license_report(_table(spark, source_dir, "documents"))


def related_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best matches among all documents for every one whose doc_id is a multiple of 100."""
    documents = _table(spark, source_dir, "documents")
    return search.top_documents(documents, documents.where(documents.doc_id % QUERY_STEP == 0))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_scan.secrets_report(_table(spark, source_dir, "documents"))


def document_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """A digest tree over all documents, with every document's proof."""
    return merkle.manifest_report(_table(spark, source_dir, "documents"))


def vector_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clusters of all embeddings."""
    return centroids.cluster_report(_table(spark, source_dir, "embeddings"))


def document_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of every document, and whether the quality rules keep it."""
    return quality_rules.rule_report(_table(spark, source_dir, "documents"))
