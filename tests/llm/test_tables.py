"""Vectors, archives and connected components."""

import base64
import hashlib
import math

import numpy as np

from clinilake.llm.components import components
from clinilake.llm.embedding_links import embedding_groups, similar_pairs
from clinilake.llm.warc import archive_pages, archive_report, read_archives


def test_tiles_find_exactly_the_similar_pairs():
    rng = np.random.default_rng(0)
    a = rng.normal(size=(300, 24))
    b = np.concatenate([a[:150] + 0.2 * rng.normal(size=(150, 24)), rng.normal(size=(100, 24))])
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    assert np.array_equal(similar_pairs(a, b, 0.98), np.einsum("ik,jk->ij", a, b) >= 0.98)


def test_odd_vectors_link_with_nothing(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.01], 1), (3, [1.0, 0.0], 1), (4, [1.0, 0.0], 2), (5, None, 1), (6, [0.0, 0.0], 1), (7, [math.nan, 1.0], 1),
            (8, [math.inf, 1.0], 1), (9, [None, 1.0], 1), (10, [], 1), (11, [1.0], 1), (12, [1.0, 0.0], None), (13, [1e-300, 0.0], 1)]
    got = {r.vec_id: tuple(r)[1:] for r in embedding_groups(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert {i for i, r in got.items() if r == (3, 1, i == 1)} == {1, 2, 3, 13}
    assert all(got[i] == (0, i, True) for i in (4, 5, 6, 7, 8, 9, 10, 11, 12))


def test_archives_give_back_every_page(spark):
    rows = [(3, "u", "same"), (1, None, "same"), (2, "u", None), (4, "u", "WARC/1.1\r\n\r\né"), (5, "u", "")]
    got = {r.page_id: r for r in archive_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for page, _, html in rows:
        payload = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
    assert {i: (r.record_type, r.refers_to) for i, r in got.items()} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None), 5: ("revisit", 2)}


def test_pages_without_an_id_are_archived_as_responses(spark):
    rows = [(None, "u", "same"), (None, "v", "same"), (7, "u", "same"), (8, "u", "same"), (None, "u", None)]
    got = archive_report(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted(((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got), key=str) == sorted(
        [(None, 4, "response", None), (None, 4, "response", None), (7, 4, "response", None), (8, 4, "revisit", 7), (None, 0, "response", None)], key=str)


def test_compressed_archives_are_read_without_payloads(spark, tmp_path):
    rows = [(1, "http://a.example/x", "p" * 300_000), (2, "http://a.example/y", "q"), (3, None, "q"), (2, "http://a.example/y", "other")]
    archive_pages(spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1), f"file://{tmp_path}")
    assert [name[-8:] for name in map(str, tmp_path.iterdir())] == [".warc.gz"]
    heads = read_archives(spark, f"file://{tmp_path}", "page_id", "target_uri", "refers_to_uri", "refers_to_page").collect()
    assert sorted(map(tuple, heads), key=str) == sorted(
        [("http://a.example/x", None, "1", None), ("http://a.example/y", None, "2", None), ("http://a.example/y", None, "2", None), ("urn:page:3", "http://a.example/y", "3", "2")], key=str)
    lengths = read_archives(spark, f"file://{tmp_path}", "page_id", "payload_length").where("page_id <> '2'").collect()
    assert {row.page_id: row.payload_length for row in lengths} == {"1": 300_000, "3": 1}


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1000 + i) for i in range(1, 400)] + [(5000, 5000)]
    got = dict(map(tuple, components(spark.createDataFrame(links, "src long, dst long").repartition(16)).collect()))
    assert got == {**dict.fromkeys(range(301), 0), **dict.fromkeys(range(1000, 1400), 1000)}
