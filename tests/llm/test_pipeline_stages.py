"""Pipeline stages on empty tables and on columns with the names that they use themselves."""

import pytest

from clinilake.llm import ngram_join, personal_data, quality, source_mix

NAMES = ["_score", "score", "_text", "_found", "_key", "_row", "_copy", "_source"]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 1), (12, 0)], "doc_id long, quality int")


def _stages(labels):
    return [lambda docs: quality.good_documents(docs, labels), ngram_join.one_of_each_group, personal_data.mask_personal_data, source_mix.mixed_documents]


def test_clashing_names_and_empty_tables(make_docs, odd_texts, labels):
    docs = make_docs([row for row in odd_texts if row[0] not in (10, 11)])
    for name, like in zip(NAMES, docs.columns[2:] + docs.columns[2:]):
        docs = docs.withColumn(name, docs[like].cast("string"))
    for stage in _stages(labels):
        assert stage(docs).columns == docs.columns and stage(docs).count() > 0
        assert stage(docs.where("false")).count() == 0


def test_without_labels_all_documents_stay(make_docs, odd_texts, labels):
    docs = make_docs(odd_texts[:8])
    assert quality.good_documents(docs, labels.where("false")).count() == 8
    assert {row.score for row in quality.quality_report(docs, labels.where("false")).collect()} == {0.5}
