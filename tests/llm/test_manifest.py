"""The manifest against a plain tree that is built at once, over made-up documents."""

import re
import zlib
from hashlib import sha256

from clinilake.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(row, text=None):
    values = [row["doc_id"], row["source"], row["lang"], row["n_chars"], row["text"] if text is None else text]
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes):
    """The root, and for each leaf the siblings left and right of it on all levels."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, place in enumerate(at):
            run = place // 8 * 8
            paths[leaf].append(("".join(nodes[run:place]), "".join(nodes[place + 1 : run + 8])))
            at[leaf] = place // 8
        nodes = [digest(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def plain_report(rows):
    langs = sorted({row["lang"] for row in rows}, key=lambda lang: (lang is not None, (lang or "").encode()))
    groups = [sorted((r for r in rows if r["lang"] == lang), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, plain_leaf(r))) for lang in langs]
    trees = [plain_tree([plain_leaf(row) for row in group]) for group in groups]
    root, tops = plain_tree([subroot for subroot, _ in trees])
    report = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for row, path in zip(group, paths):
            node = leaf = plain_leaf(row)
            if row["text"] is not None and row["doc_id"] is not None and zlib.crc32(str(row["doc_id"]).encode()) % 3 == 0:
                node = plain_leaf(row, re.sub("[A-Z]", lambda capital: capital[0].lower(), row["text"]))
            for left, right in path + top:
                node = digest(left, node, right)
            proof = digest(*[left + right for left, right in path + top])
            report.append((row["doc_id"], leaf, subroot, root, proof, node, node == root))
    return report


def _sorted(rows):
    return sorted((tuple(row) for row in rows), key=str)


def _docs(spark, sizes):
    rows = [(1000 * tree + i, f"Text {i} É", lang, f"s{i % 3}", i) for tree, (lang, size) in enumerate(sizes) for i in range(size)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")


def test_report_matches_plain_trees_of_all_heights(spark):
    docs = _docs(spark, [("en", 600), ("de", 513), ("é", 9), ("fr", 8), (None, 1), ("zz", 65), ("a", 1), ("b", 2), ("c", 1), ("d", 3)]).repartition(7)
    assert _sorted(merkle.manifest_report(docs).collect()) == _sorted(plain_report(docs.collect()))


def test_odd_rows(make_docs, odd_texts):
    docs = make_docs([*odd_texts, odd_texts[0]]).withColumnRenamed("found", "place").withColumnRenamed("score", "digest")
    report = merkle.manifest_report(docs).collect()
    assert len(report) == len(odd_texts) + 1
    assert _sorted(report) == _sorted(plain_report(docs.collect()))


def test_one_row_is_its_own_root(make_docs):
    row = merkle.manifest_report(make_docs([(1, "Only")])).first()
    assert row["leaf"] == row["subroot"] == row["root"] and row["proof_sha256"] == digest("")


def test_empty_table(make_docs):
    empty = make_docs([(1, "x")]).where("false")
    assert merkle.manifest_report(empty).count() == 0
    assert merkle.build_manifest(empty.select("lang", "doc_id", merkle.row_digest().alias("digest"))).root() is None


def test_few_levels_are_kept(spark):
    leaves = _docs(spark, [("en", 600)]).select("lang", "doc_id", merkle.row_digest().alias("digest"))
    assert [level.count() for level in merkle.build_manifest(leaves).levels] == [600, 2, 1]
