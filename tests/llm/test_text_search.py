"""Exact duplicates, spelling variants and ranked search against brute force, odd rows included."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerline.llm.exact_duplicates import build_index, directory, exact_duplicates
from ledgerline.llm.ranked_search import ranked
from ledgerline.llm.spelling_variants import spelling_variants
from tests.conftest import data_dir

# Made-up texts: white space of all kinds, nulls, ties, repeated and very long rows.
ODD = [
    (1, "one  two"), (2, "one two"), (3, "one\ttwo"), (4, None), (5, ""), (6, " "), (7, "\n"), (8, "One two"),
    (9, "one two "), (10, "long " * 50_000), (11, "long  " * 50_000), (12, "é ß 東京"), (13, "one two"), (14, "one two"),
]
SCHEMA = "doc_id long, text string"


def _documents(spark, scale="sf0.001"):
    return spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text")


def _pairs(df):
    return [(r.doc_id, r.text) for r in df.collect()]


def _equal_texts(rows):
    norm = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", t or "")) for i, t in rows]
    groups = defaultdict(list)
    for i, t in norm:
        groups[t].append(i)
    return sorted((i, min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in norm)


@pytest.mark.parametrize("key_bits", [64, 3])
def test_exact_duplicates_equal_brute_force_also_when_keys_collide(spark, key_bits):
    docs = spark.createDataFrame(ODD, SCHEMA).unionByName(_documents(spark).selectExpr("doc_id + 100 AS doc_id", "text"))
    found = exact_duplicates(docs.selectExpr("*", "1 AS key", "2 AS keep_id"), key_bits, bucket_entries=20)
    assert sorted(tuple(r) for r in found.collect()) == _equal_texts(_pairs(docs))


def test_index_buckets_split_until_they_fit(spark):
    docs = _documents(spark, "sf0.01")
    index = build_index(docs, bucket_entries=50)
    sizes = [r["count"] for r in index.groupBy("depth", "bucket").count().collect()]
    assert max(sizes) <= 50 and len(sizes) > 10
    assert directory(index).where("depth > 0").isEmpty()
    assert exact_duplicates(docs.limit(0)).count() == 0


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) > len(b):
        a, b = b, a
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _variants(rows):
    words = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            words[run[: h % len(run)] + run[h % len(run) + 1 :] if h % 97 == 0 else run] += 1
    words = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    by_length, forms, out = defaultdict(list), {}, []
    for w in words:
        by_length[len(w)].append(w)
    near = {w: [v for k in (-1, 0, 1) for v in by_length[len(w) + k] if _one_edit(w, v)] for w in words}
    for w, n in words.items():
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * n else None
    for w, n in words.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, n, len(near[w]), words[forms[w]] if forms[w] else None))
    return sorted(out)


def test_spelling_variants_equal_brute_force_in_tiles_of_any_size(spark):
    odd = [(900 + i, t) for i, t in enumerate(["aaaaa aaaaaa aaaaaaa", "Éclair éclair Eclair eclair", None, "", "x" * 3000 + " " + "x" * 3001])]
    docs = spark.createDataFrame([*odd, *odd, *odd], SCHEMA).unionByName(_documents(spark))
    expected = _variants(_pairs(docs))
    assert len(expected) > 300 and any(r[1] for r in expected)
    for tile in (1024, 40):
        assert sorted(tuple(r) for r in spelling_variants(docs, tile).collect()) == expected
    assert spelling_variants(docs.limit(0)).count() == 0


def _search(rows, items, top):
    terms = lambda t: re.findall("[^\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(terms(t))) for i, t in rows]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_words if n_words else 50
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t]
            )
            scores += [(-score, doc_id)] if score else []
        out += [(item, k, d, -s) for k, (s, d) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def test_ranked_search_equals_brute_force_in_blocks_and_bundles_of_any_size(spark):
    copies = [(500 + i, "the same words in many rows") for i in range(60)]
    docs = spark.createDataFrame([*ODD, *copies], SCHEMA).unionByName(_documents(spark).selectExpr("doc_id + 1000 AS doc_id", "text"))
    items = spark.read.parquet(f"{data_dir('sf0.001')}/benchmark.parquet").select("item_id", "text")
    odd = [(901, "one TWO one"), (902, None), (903, "the same words"), (904, "東京 é"), (905, "unheardof"), (906, "")]
    items = items.unionByName(spark.createDataFrame(odd, "item_id long, text string"))
    asked = [(r.item_id, r.text) for r in items.collect()]
    for top, block_docs, bundle_terms in ((50, 2048, 200_000), (5, 40, 300)):
        found = ranked(docs, items, top, block_docs, bundle_terms)
        assert sorted(tuple(r) for r in found.collect()) == _search(_pairs(docs), asked, top)
    assert ranked(docs.limit(0), items).count() == 0 and ranked(docs, items.limit(0)).count() == 0
