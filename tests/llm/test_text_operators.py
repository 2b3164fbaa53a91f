"""Operators on documents, against plain versions of what they compute."""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from clinilake.llm import license_scan, ngram_join, personal_data, quality, search, secret_scan, source_mix, tokens

LOWER = {c: c + 32 for c in range(65, 91)}


def words(text):
    return re.findall(r"[^ \t-\r]+", (text or "").translate(LOWER))


def test_ngram_groups_equal_all_pairs(make_docs, odd_texts):
    rng = random.Random(3)
    base = [f"t{i}" for i in range(40)]
    near = [(100 + i, " ".join(w if rng.random() > 0.03 else f"n{rng.random()}" for w in base)) for i in range(60)]
    texts = odd_texts + near
    sets = {}
    for doc, text in texts:
        w = words(text)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())
    ids = sorted(i for i in sets if i is not None)
    group = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = ngram_join.ngram_jaccard_groups(make_docs(texts)).collect()
    assert Counter((r.doc_id, r.n_shingles, r.component_id) for r in got) == Counter((i, len(sets[i]), group.get(i)) for i, _ in texts)


def test_one_document_of_each_group_stays(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    kept = ngram_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 4, 5, 6, 7, 9, None, 10, 11, 12, 13])


def luhn(digits):
    return sum(int(c) if i % 2 == 0 else sum(map(int, str(2 * int(c)))) for i, c in enumerate(digits[::-1])) % 10 == 0


def test_fixed_personal_data_equals_plain_patterns():
    patterns = {
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+": lambda m, d: True,
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)": lambda m, d: all(int(x) <= 255 for x in m.split(".")),
        r"[0-9]([ -]?[0-9])+": lambda m, d: 16 <= len(d) <= 19 and luhn(d),
        r"\+[0-9][ ().0-9-]+[0-9]": lambda m, d: 8 <= len(d) <= 15,
    }
    rng = random.Random(5)
    bits = ["a@b.c", "@", "1.2.3.4", ".", "5", "+1 (", " ", "-", "4111 1111 1111 1111", "+49 30 1234567", "x@y", "@z.de", "256.1.1.1", "é", "٣", "(", "+"]
    for _ in range(5000):
        text = "".join(rng.choices(bits, k=rng.randint(1, 10)))
        plain = [(k, *m.span()) for k, (p, fits) in enumerate(patterns.items()) for m in re.finditer(p, text) if fits(m[0], re.sub("[^0-9]", "", m[0]))]
        assert personal_data.fixed_spans(text) == plain, text


def test_contexts_of_known_data_find_unseen_identifiers(make_docs):
    known = [(i, f"{i} left his number +1 (555) 010-{1000 + i} today") for i in range(30)]
    docs = make_docs([*known, (50, "he left his number 5550-10-77123 today"), (51, "part 5550-10-77999 is red")])
    spans = {r.doc_id: r.spans for r in personal_data.personal_data_report(docs).collect()}
    assert spans[50] == "id:19:32" and spans[51] == "" and spans[3].startswith("phone:")


def test_masking_keeps_rows_and_columns(make_docs, odd_texts):
    docs = make_docs(odd_texts)
    masked = personal_data.mask_personal_data(docs)
    text = dict(masked.select("doc_id", "text").collect())
    assert masked.columns == docs.columns and masked.count() == docs.count()
    assert text[12] == "mail [EMAIL] or [IP], card [CARD], call [PHONE]" and text[4] is None


def test_secret_models_separate_random_strings_from_identifiers(make_docs):
    rng = random.Random(1)  # all of these secrets are made up
    key = lambda n: "".join(rng.choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", k=n))
    texts = [(i, f"the common words of an ordinary text and password={key(20)}") for i in range(300)]
    docs = make_docs([*texts, (900, f"see {key(32)}7a here"), (901, "see theOrdinaryTextOfCommonWords2 here"), (902, None)])
    spans = {r.doc_id: r.spans for r in secret_scan.secrets_report(docs).collect()}
    assert spans[900] == "random:4:38" and spans[901] == "" and spans[902] == "" and spans[5].startswith("assign:")


def test_secret_models_learn_from_values_and_judge_letters_and_short_strings(make_docs):
    rng = random.Random(2)  # all of these secrets are made up
    letters = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
    key = lambda n, kinds=letters + "0123456789": "".join(rng.choices(kinds, k=n))
    texts = [(i, f"the common words of an ordinary text and password: {key(20)} or token={key(19)}=") for i in range(300)]
    odd = [key(24, letters), key(13), "theOrdinaryPasswordField2", "the_common_words", "2024-01-02-030405", "-" * 40]
    docs = make_docs([*texts, *[(900 + i, f"see {string} here") for i, string in enumerate(odd)]])
    spans = {r.doc_id: r.spans for r in secret_scan.secrets_report(docs).collect()}
    assert [spans[900 + i] for i in range(len(odd))] == ["random:4:28", "random:4:17", "", "", "", ""]
    assert secret_scan.random_samples("password: abcdef123 API_KEY='xyz123=' token=no") == ["abcdef123", "xyz123="]


def test_fixed_secrets_equal_plain_patterns(make_docs):
    rng = random.Random(6)  # pieces of made-up secrets
    pieces = ["password", "TOKEN", "api_key", "=", ": ", "'", " ", "é", "AKIA", "ABCDEFGH01234567", "0123456789abcdef", "deadbeef", "x.y/z", "\n"]
    texts = [(i, "".join(rng.choices(pieces, k=rng.randrange(12)))) for i in range(400)]
    patterns = [
        (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[1]) >= 6),
        (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), (r"[0-9a-f]+", lambda m: len(m[0]) >= 24),
    ]
    got = {r.doc_id: r for r in secret_scan.secrets_report(make_docs(texts)).collect()}
    for doc, text in texts:
        spans = sorted((m.start(), kind, m.end()) for kind, (form, holds) in enumerate(patterns) for m in re.finditer(form, text) if holds(m))
        joined = ",".join(f"{secret_scan.KINDS[kind]}:{start}:{end}" for start, kind, end in spans)
        counts = Counter(kind for _, kind, _ in spans)
        assert got[doc].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert (got[doc].n_assign, got[doc].n_access, got[doc].n_hex) == (counts[0], counts[1], counts[2])


def test_licence_phrases_and_templates(make_docs, odd_texts):
    texts = odd_texts + [(20, "GNU General Public-License. CC  by, all rights RESERVED"), (21, "Licensed under the Apache License, Version 2.0.")]
    got = {r.doc_id: r for r in license_scan.license_report(make_docs(texts)).collect()}
    assert (got[20].n_base, got[20].first_word, got[20].last_word, got[20].base_labels) == (3, 1, 6, "cc-by,gpl,reserved")
    assert (got[21].n_base, got[21].labels, got[21].score) == (0, "apache-2.0", 1.0)
    assert got[4].n_words == 0 and got[11].n_words == 120_000


@pytest.mark.parametrize("text, labels", [
    ("Released under the MIT License.", "mit"),
    ("SPDX-License-Identifier: MIT", "mit"),
    ("Licensed under CC BY 4.0", "cc-by"),
    ("Licensed under CC BY-NC 4.0.", "cc-by,cc-by-nc"),
    ("Licensed under CC BY-NC-SA 4.0.", "cc-by,cc-by-nc-sa"),
    ("The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.", "mit"),
    ("Neither the name of the University nor the names of its contributors may be used to endorse or promote products", "bsd"),
    ("made available under the terms of the Eclipse Public License v. 2.0", ""),
    ("We permit you to use the terms of the software", ""),
])
def test_each_licence_is_told_from_the_others(text, labels):
    scanner = license_scan.LicenseScanner(license_scan.PHRASES, license_scan.common_templates())
    [(_, spans, _)] = scanner.scan(pa.array([text]))
    assert ",".join(sorted({span["label"] for span in spans})) == labels


def test_licence_spans_give_the_places_of_each_label(make_docs):
    texts = [(1, "Some code. Released under the MIT License. All rights reserved."), (None, "Plain words"), (2, None)]
    got = {r.doc_id: [tuple(s) for s in r.spans] for r in license_scan.license_spans(make_docs(texts)).collect()}
    assert got == {1: [("mit", 3, 6, 1.0, False), ("reserved", 7, 9, 1.0, True)], None: [], 2: []}


def test_token_ids_equal_those_of_the_library(make_docs, odd_texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    docs = make_docs(odd_texts)
    got = {r.doc_id: (r.ids, r.decoded) for r in tokens.decode(tokens.encode(docs, path), path).collect()}
    report = {r.doc_id: r for r in tokens.encoding_report(docs, path).collect()}
    for doc, text in odd_texts:
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[doc] == (ids, text or "")
        assert report[doc].ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()


def test_mix_comes_near_its_targets(make_docs, odd_texts):
    texts = [(i, "word " * (1 + i % 50)) for i in range(3000)]
    rows = source_mix.mix_report(make_docs(texts)).collect()
    size, taken, target = Counter(), Counter(), {}
    for r in rows:
        size[r.target] += r.size
        taken[r.target] += r.taken
        assert r.taken <= 2 * r.size
    assert abs(sum(taken.values()) - 1.5 * sum(size.values())) < 0.01 * sum(size.values())
    assert all(abs(taken[t] - t) < 0.02 * t for t in taken)
    assert rows and sorted(rows) == sorted(source_mix.mix_report(make_docs(texts)).collect())
    assert source_mix.mix_report(make_docs(odd_texts)).count() == len(odd_texts)
    assert source_mix.mixed_documents(make_docs(odd_texts)).columns == make_docs([]).columns


def test_quality_of_held_out_texts(make_docs, spark):
    rng = random.Random(2)
    prose = lambda: " ".join(rng.choice(["alpha", "beta", "gamma", "delta"]) for _ in range(40)).capitalize() + "."
    texts = [(i, prose() if i % 2 else "".join(rng.choices("#$%&*! AB", k=200))) for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2, 0) for i, _ in texts] + [(None, 1, 0), (9999, None, None)], "doc_id long, quality int, toxic int")
    docs = make_docs([*texts, (5000, None), (5001, "")])
    rows = quality.quality_report(docs, labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert held and all(r.predicted == r.doc_id % 2 for r in held) and all(0 <= r.score <= 1 for r in rows)
    assert quality.good_documents(docs, labels).columns == docs.columns


def test_search_equals_scoring_every_document(make_docs, odd_texts):
    docs = make_docs([r for r in odd_texts if r[0] != 10])
    got = search.top_documents(docs, docs.where("doc_id in (1, 4, 7)"), 3).collect()
    assert [(r.query_id, r["rank"], r.doc_id) for r in sorted(got)] == [(1, 1, 1), (1, 2, 2), (1, 3, 2), (7, 1, 7), (7, 2, 8), (7, 3, 13)]


def test_search_over_many_shards_finds_the_best_by_bm25(make_docs, monkeypatch):
    monkeypatch.setattr(search, "SHARD_TERMS", 5_000)
    monkeypatch.setattr(search, "QUERY_TERMS", 1_000)
    rng = random.Random(4)
    texts = {i: [f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(rng.choice([5, 40, 300]))] for i in range(900)}
    n, mean = len(texts), sum(map(len, texts.values())) / len(texts)
    counts = {i: Counter(text) for i, text in texts.items()}
    found_in = Counter(w for c in counts.values() for w in c)

    def bm25(query, doc):
        long = search.K1 * (1 - search.B + search.B * len(texts[doc]) / mean)
        return sum(
            times * math.log(1 + (n - found_in[w] + 0.5) / (found_in[w] + 0.5)) * counts[doc][w] * (search.K1 + 1) / (counts[doc][w] + long)
            for w, times in counts[query].items() if w in counts[doc]
        )

    docs = make_docs([(i, " ".join(text)) for i, text in texts.items()])
    queries = docs.where("doc_id % 30 = 0")
    got = {}
    for r in sorted(search.top_documents(docs, queries.union(queries)).collect()):
        got.setdefault(r.query_id, []).append((r.doc_id, r.score))
    assert sorted(got) == list(range(0, 900, 30))
    for query, best in got.items():
        scores = {doc: bm25(query, doc) for doc in texts}
        assert [score for _, score in best] == pytest.approx(sorted(scores.values(), reverse=True)[: len(best)])
        assert len(best) == search.BEST and all(scores[doc] == pytest.approx(score) for doc, score in best)


def test_search_reads_no_lists_of_common_terms():
    # Each document has the 50 common terms and one of its own.
    docs = [(i, 51, np.append(np.arange(50), 1000 + i), np.full(51, 1 + i % 3, np.int32)) for i in range(200)]
    row = search._packed(docs)
    shard = search.Shard({name: row[name][0].as_buffer() for name in row.schema.names}, 51.0)
    assert len(shard.docs) == 200
    nothing = np.zeros(0, np.int64), np.zeros(0)
    common, own = shard.best([(np.arange(50), np.ones(50)), (np.array([3, 1007]), np.ones(2))], 3, [nothing, nothing])
    assert common[0].tolist() == [2, 5, 8] and len(set(common[1])) == 1
    assert own[0].tolist() == [7, 2, 5]


@pytest.mark.parametrize("operator", [
    ngram_join.ngram_jaccard_groups, personal_data.personal_data_report, personal_data.mask_personal_data, secret_scan.secrets_report,
    license_scan.license_report, source_mix.mix_report, source_mix.mixed_documents, lambda docs: search.top_documents(docs, docs),
])
def test_an_empty_table_gives_an_empty_result(make_docs, operator):
    assert operator(make_docs([])).count() == 0
