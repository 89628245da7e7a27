"""Corpus operators against brute force, round trips and held-out accuracy.

All texts are made up for the tests; odd rows hold nulls, empty texts, repeats
and columns whose names clash with the operators' own.
"""

import hashlib
import io
import os
import random
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm import archives, components, files, fingerprints, language, mixing, near_duplicates, near_vectors, packing, quality, scoring, token_files, tokens

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, key string, band int"


def _text(rng, stems, n):
    return " ".join("".join(rng.choice(stems) for _ in range(rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    stems = {"aa": ["the", "ing", "tion", "er", "wh"], "bb": ["eau", "ment", "que", "oi", "ç"]}
    found = []
    for i in range(120):
        lang = ["aa", "bb"][i % 2]
        found.append([i, _text(rng, stems[lang], rng.randint(30, 200)), lang, f"s{i % 3}"])
    words = found[10][1].split()
    found.append([200, " ".join(words[:-1] + ["changed"]), "aa", "s0"])
    found.append([201, found[10][1].upper(), "aa", "s0"])
    found += [[202, None, None, None], [203, "", "aa", "s1"], [204, " \n\t", None, "s1"], [205, "12 34 !!", None, None]]
    found += [[206, "two words", "aa", "s2"], [207, "Two  words", "aa", "s2"], [207, "Two  words", "aa", "s2"], [None, "no id here", "aa", "s0"]]
    return [(*r, len(r[1] or ""), "x", "y", 1) for r in found]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_empty_tables(nothing):
    for operator in (
        fingerprints.edited_fingerprints, language.identified, scoring.scored, near_duplicates.near_duplicates,
        mixing.mixed, packing.packed_sequences, near_duplicates.without_near_duplicates, mixing.mixed_copies,
    ):
        assert operator(nothing).count() == 0, operator.__name__


def test_fingerprints(docs, rows):
    found = fingerprints.edited_fingerprints(docs, rarest=0.0, most_common=0.9, block_docs=20).collect()  # few words, so a wide band
    assert len(found) == len(rows)
    ordered = sorted((r for r in rows if r[0] is not None), key=lambda r: -r[0]) + [r for r in rows if r[0] is None]
    edited = {}
    for i, r in enumerate(ordered):
        text, following = r[1] or "", ordered[(i + 1) % len(ordered)][1] or ""
        cut = len(text) // 2
        edited.setdefault(r[0], set()).add(hashlib.sha256((text[: len(text) - cut] + following[:cut]).encode()).hexdigest())
    assert all(r["edited_sha256"] in edited[r["doc_id"]] for r in found if r["doc_id"] is not None)
    by_id = {r["doc_id"]: r for r in found}
    assert by_id[10]["fingerprint"] == by_id[201]["fingerprint"]
    assert all(0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1 for r in found)
    long = [by_id[i] for i in range(120)]
    assert np.mean([r["near_edited"] for r in long]) > np.mean([r["near_next"] for r in long]) + 0.1


def test_a_third_of_near_copies_stay_alike(spark):
    rng = random.Random(7)
    text = lambda: [f"w{rng.randrange(3000)}" for _ in range(60)]
    shared = text()
    data = [(i, " ".join(text())) for i in range(800)]
    data += [(1000 + i, " ".join([*shared[: i % 60], f"changed{i}", *shared[i % 60 + 1 :]])) for i in range(400)]
    found = fingerprints.edited_fingerprints(spark.createDataFrame(data, "doc_id long, text string")).collect()
    copies = [r for r in found if 1000 < r["doc_id"]]  # copy 1000 is followed by another text
    assert np.mean([r["near_next"] for r in copies]) > 0.9 and np.mean([r["near_edited"] for r in copies]) > 0.25
    assert np.mean([r["near_next"] for r in found if r["doc_id"] < 800]) < 0.1


def test_languages(docs):
    found = {r["doc_id"]: r for r in language.identified(docs).collect()}
    held = [i for i in range(120) if found[i]["held_out"]]
    assert held and all(found[i]["lang_pred"] == ["aa", "bb"][i % 2] for i in held)
    assert {found[i]["lang_pred"] for i in (202, 203, 204, 205)} == {"und"}


def _shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_near_duplicates_equal_brute_force(docs, rows):
    sets = {r[0]: _shingles(r[1]) for r in rows if r[0] is not None}
    parent = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((parent[a], parent[b]))
                parent = {i: low if p == high else p for i, p in parent.items()}
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        if r["doc_id"] is not None:
            assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), parent[r["doc_id"]])
    assert near_duplicates.without_near_duplicates(docs).count() == len(set(parent.values())) + 1


def test_similar_sets_share_a_band():
    hashes = np.random.default_rng(6).integers(0, 1 << 63, (8000, 32), np.uint64)  # 24 of 32 in common
    left, right = (near_duplicates._bands(near_duplicates.min_max_signatures(list(s)), near_duplicates.BAND_ROWS) for s in (hashes[:, :28], np.delete(hashes, range(24, 28), 1)))
    assert (left == right).any(1).all()


def test_components_agree_at_any_size(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(0, 30)] + [(rng.randint(100, 200), rng.randint(100, 200)) for _ in range(60)]
    df = spark.createDataFrame(edges, "a long, b long")
    small, large = (sorted(map(tuple, components.components(df, n).collect())) for n in (1000, 0))
    assert small == large and (30, 0) in small


def test_mix_comes_near_its_targets(docs, rows):
    found = mixing.mixed(docs, block_words=8).collect()
    assert len(found) == len(rows) and sorted(map(str, found)) == sorted(map(str, mixing.mixed(docs, block_words=8).collect()))
    assert all(r["taken"] <= 2 * r["size"] for r in found)
    total = sum(len((r[1] or "").split()) for r in rows)
    assert sum(r["size"] for r in found) == total
    assert sum({(r["source_size"], r["target"]) for r in found} and {r["target"]: r["target"] for r in found}.values()) == pytest.approx(1.5 * total)
    assert sum(r["taken"] for r in found) == pytest.approx(1.5 * total, rel=0.05)


def test_quality_keeps_good_text(spark, docs):
    junk = spark.createDataFrame([(1000 + i, "BUY!! NOW!! " * 40) for i in range(20)], "doc_id long, text string")
    labels = docs.where("doc_id < 120").selectExpr("doc_id", "1 quality", "0 toxic")
    found = quality.selected(docs.select("doc_id", "text").union(junk), labels).collect()
    assert not any(r["kept"] for r in found if (r["doc_id"] or 0) >= 1000)
    assert all(r["kept"] for r in found if (r["doc_id"] or 0) < 1000)


def test_kth_largest_is_exact(spark):
    values = [random.Random(1).choice([i, 7.5]) for i in range(3000)] + [float(i % 50) for i in range(9000)]
    keys = spark.createDataFrame([(float(v),) for v in values], "key double")
    for k in (1, 500, 8000, 11999):
        assert quality.largest_bound(keys, k) == sorted(values, reverse=True)[k - 1]


def test_scores(docs, rows):
    found = scoring.scored(docs).collect()
    assert len(found) == len(rows)
    tokens_of = lambda t: [*(t or "").encode().lower().split(), None]
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    counts = {}
    for r in rows:
        if not held(r[0]):
            for t in tokens_of(r[1]):
                counts[t] = counts.get(t, 0) + 1
    total, texts = sum(counts.values()), {r[0]: r[1] for r in rows}
    for r in found:
        own = tokens_of(texts[r["doc_id"]])
        base = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in own)
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(own), sum(t in counts for t in own), total)
        assert r["base_score"] == pytest.approx(base) and r["score"] < 0
    assert sum(r["score"] for r in found if r["held_out"]) > sum(r["base_score"] for r in found if r["held_out"])


def test_scores_learn_from_documents_outside_the_sample(spark, monkeypatch):
    monkeypatch.setattr(scoring, "SAMPLE_DOCS", 0)
    cycle = [f"{a}{b}" for a in "abcde" for b in "wxyz"]
    texts = [(i, " ".join(cycle[(i + j) % 20] for j in range(300))) for i in range(600)]
    held = [r for r in scoring.scored(spark.createDataFrame(texts, "doc_id long, text string")).collect() if r["held_out"]]
    assert held and all(r["score"] > 0.5 * r["base_score"] for r in held)  # each word follows from the one before


def test_class_probabilities_are_normalised():
    classes = np.random.default_rng(0).integers(0, 5, 400)
    before = scoring.contexts(classes, np.array([0, 400]))
    given = scoring.train(classes, before, 50).log_probabilities(before)
    assert np.exp(given).sum(1) == pytest.approx(np.ones(400), abs=1e-4)


@pytest.mark.parametrize("threshold", [0.98, 0.5])
def test_near_vectors_equal_brute_force(spark, threshold):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(12, 16))
    data = [(i, (base[i % 12] + rng.normal(size=16) * 0.1 * (i % 3)).tolist(), i % 2) for i in range(150)]
    odd = [(500, None, 0), (501, [0.0] * 16, 0), (502, [float("nan")] * 16, 1), (503, data[0][1], None), (504, data[0][1], 0), (505, [None] + [1.0] * 15, 0)]
    found = {r["vec_id"]: r for r in near_vectors.near_duplicate_vectors(spark.createDataFrame(data + odd, "vec_id long, embedding array<double>, label int"), threshold).collect()}
    good = [*data, odd[4]]
    x = np.array([v for _, v, _ in good])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    same = np.array([g[2] for g in good])
    linked = (x @ x.T >= threshold) & (same[:, None] == same)
    np.fill_diagonal(linked, False)
    label = components.smallest_reachable(*np.nonzero(linked), len(good))
    for i, (vec, _, _) in enumerate(good):
        assert (found[vec]["n_links"], found[vec]["component_id"]) == (linked[i].sum(), good[label[i]][0])
    assert all(found[i]["n_links"] == 0 and found[i]["kept"] for i in (500, 501, 502, 503, 505))


def test_archives_round_trip(spark):
    page = "<p>é" + "x" * 200
    pages = [(3, "u", page), (1, None, page), (2, "u\nv", "short"), (4, "w", "short"), (5, "w", None), (None, "n", page)]
    found = archives.read_archives(archives.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"))).collect()
    by_id = {r["page_id"]: r for r in found}
    assert len(found) == 6 and {i for i, r in by_id.items() if r["record_type"] == "revisit"} == {3, None}
    assert by_id[3]["refers_to"] == 1 and by_id[1]["payload"].decode() == page
    for i, _, html in pages:
        data = (html or "").encode()
        assert (by_id[i]["payload_bytes"], by_id[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())


def test_zip64_directories(monkeypatch):
    for name, value in (("ZIP64_LIMIT", 10), ("ZIP_FILECOUNT_LIMIT", 1)):
        monkeypatch.setattr(zipfile, name, value)
    data = archives.package(b"r" * 50, [{"offset": 0}])
    assert b"PK\x06\x06" in data
    start, size = archives.members(io.BytesIO(data))[archives.RECORDS]
    assert data[start : start + size] == b"r" * 50


def test_packing_holds_every_token_once():
    rng = np.random.default_rng(4)
    for lengths in ([1], [4096], [5000, 3, 4096], rng.integers(1, 9000, 300), rng.integers(1, 40, 500), rng.integers(2100, 4000, 99)):
        pieces = packing.pack(np.array(lengths))
        for doc, n in enumerate(lengths):
            own = sorted(map(tuple, pieces[pieces[:, 0] == doc][:, 1:3]))
            assert own[0][0] == 0 and sum(x[1] for x in own) == n and all(a[0] + a[1] == b[0] for a, b in zip(own, own[1:]))
        for sequence in np.unique(pieces[:, 3]):
            held = sorted(map(tuple, pieces[pieces[:, 3] == sequence][:, [4, 2]]))
            size = sum(x[1] for x in held)
            assert held[0][0] == 0 and all(sum(a) == b[0] for a, b in zip(held, held[1:])) and size <= 4096 and size & (size - 1) == 0


def test_word_cache_equals_whole_texts():
    content = tokens.tokenizer_text()
    from tokenizers import Tokenizer

    texts = ["It's a TEST, e.g. of 3.5... words.", "É.  l'été ÇA\x1c x", "a <|endoftext|> b <|ENDOFTEXT|>", "stop.", "", "á ́b 日本語、です。 x.,y"]
    whole = [e.ids for e in Tokenizer.from_str(content).encode_batch(texts, add_special_tokens=False)]
    assert [list(i[:-1]) for i in tokens.WordEncoder(content).encode(texts, 1)] == whole


def test_token_files_round_trip(spark, docs, rows, monkeypatch):
    ids = {}
    encoder = tokens.WordEncoder(tokens.tokenizer_text())
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    found = token_files.read_token_files(token_files.write_token_files(docs, token_files.token_file_folder(docs))).orderBy(F.asc_nulls_first("doc_id"), "start").collect()
    for r, own in zip(ordered, found, strict=True):
        ids = encoder.encode([r[1]], 1)[0]
        assert tuple(own) == (r[0], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_token_file_blocks():
    ids = [np.arange(n, dtype="<u4") * 7 for n in (5, 0, 40)]
    data = io.BytesIO(token_files.encode_file([3, None, 9], ids, block_ids=8))
    found = [(doc, np.concatenate([np.zeros(0, "<u4"), *parts]).tolist()) for doc, parts in token_files.read_file(data)]
    assert found == [(d, i.tolist()) for d, i in zip([3, None, 9], ids)]


def test_language_sample_is_bounded_when_most_texts_are_copies(spark, monkeypatch):
    copies = spark.range(4000).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'the same text', concat('text ', id)) AS text", "IF(id % 2 = 0, 'aa', 'bb') AS lang")
    collected, to_pandas = [], type(copies).toPandas
    monkeypatch.setattr(type(copies), "toPandas", lambda df: collected.append(to_pandas(df)) or collected[-1])
    for docs in (copies, copies.withColumn("doc_id", F.lit(3))):  # also where copies share an id
        language.fit(docs, sample_docs=60)
        assert 20 <= len(collected[-1]) <= 120


def test_vectors_of_extreme_length_are_compared(spark):
    data = [(1, [1e-200, 2e-200], 0), (2, [1e200, 2e200], 0), (3, [1.0, 2.0], 0), (4, [2e200, -1e200], 0)]
    rows = near_vectors.near_duplicate_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"), 0.98).collect()
    assert sorted((r.vec_id, r.n_links, r.component_id) for r in rows) == [(1, 2, 1), (2, 2, 1), (3, 2, 1), (4, 0, 4)]


def test_mixed_copies_keep_every_column(spark):
    rows = [(i, f"word{i} " * 30, "a", i, i) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _copies long, _ratio long")
    mix = mixing.mixed_copies(docs)
    assert mix.columns == docs.columns
    found = mix.collect()
    assert found and all(r._copies == r._ratio == r.doc_id for r in found)


def test_each_file_has_a_partition_to_itself(spark):
    listed = spark.createDataFrame([(str(i),) for i in range(40)], "path string").coalesce(1)
    assert files.one_by_one(listed).rdd.getNumPartitions() == 40
