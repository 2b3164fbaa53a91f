"""From raw documents to a training mix in token ids.

Each stage takes ``(spark, docs, source_dir)`` and returns the documents that it keeps, with
the columns they came with; the last returns their token ids. ``run`` applies all stages to
the documents of a folder and keeps each result in the shared folder, so that a stage reads
only what the one before has written.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from clinilake.llm import ngram_join, personal_data, quality, source_mix, tokens
from clinilake.llm.jobs import vocabulary_file
from clinilake.llm.storage import shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the folder's labelled documents."""
    labelled = spark.read.parquet(f"{source_dir}/documents.parquet")
    return quality.good_documents(docs, spark.read.parquet(f"{source_dir}/labels.parquet"), labelled)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    return ngram_join.one_of_each_group(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return personal_data.mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources have their target weights."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document."""
    return tokens.encode(docs, vocabulary_file())


STAGES = [
    ("quality", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The result of all stages on the documents of ``source_dir``."""
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
