"""Operators on repeated text, against brute-force versions."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from convene.llm.decontaminate import is_contaminated, passage_matches, without_contaminated
from convene.llm.repeats import WINDOW, cut_repeats, without_repeats
from convene.llm.simhash import GrayIndex, near_duplicates, near_fingerprints, one_per_group
from tests.llm.conftest import prose


def _texts(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}


def test_words_of_earlier_windows_are_removed(odd_documents):
    got = {r["doc_id"]: r["found"] for r in without_repeats(odd_documents, "found", ["doc_id"]).collect()}
    seen = set()
    for doc, text in sorted(_texts(odd_documents).items()):
        words = (text or "").encode().split()
        gone = set()
        for i in range(len(words) - WINDOW + 1):
            window = tuple(words[i : i + WINDOW])
            gone.update(range(i, i + WINDOW) if window in seen else ())
            seen.add(window)
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone).decode()
        assert tuple(got[doc]) == (len(words), len(gone), kept), doc


def test_cutting_keeps_columns_and_clean_texts(odd_documents):
    before = _texts(odd_documents)
    out = cut_repeats(odd_documents)
    assert out.columns == odd_documents.columns
    after = _texts(out)
    assert after[1] == before[1] and after[3] is None and after[5] == before[5]
    assert 7 not in after and after[8] == "more"
    assert out.where("doc_id = 8").first()["n_chars"] == 4


def test_documents_without_id_keep_their_words(spark):
    text = prose(1, 40)
    docs = spark.createDataFrame([(None, text), (1, text), (2, text)], "doc_id long, text string")
    found = {r["doc_id"]: r["found"]["n_removed"] for r in without_repeats(docs).collect()}
    assert found == {None: 0, 1: 0, 2: 40}


def _fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(odd_documents):
    prints = {d: _fingerprint(t) for d, t in _texts(odd_documents).items()}
    group = {d: d for d in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    rows = near_duplicates(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert {r["doc_id"]: (r["bits"] % 2**64, r["component_id"]) for r in rows} == {d: (prints[d], group[d]) for d in prints}
    kept = one_per_group(odd_documents)
    assert kept.columns == odd_documents.columns
    assert set(_texts(kept)) == set(group.values())


def test_gray_index_finds_all_near_pairs():
    import numpy as np

    random = np.random.default_rng(1)
    base = random.integers(0, 2**64, 40, np.uint64)
    flips = (np.uint64(1) << random.integers(0, 64, 600, np.uint64)) | (np.uint64(1) << random.integers(0, 64, 600, np.uint64))
    prints = np.unique(np.r_[base, random.choice(base, 600) ^ flips])
    index = GrayIndex(prints)
    found = {(int(index.prints[a]), int(index.prints[b])) for x, y in index.pairs(2) for a, b in zip(x, y, strict=True)}
    every = [int(p) for p in prints]
    expected = {(a, b) for i, a in enumerate(every) for b in every[i + 1 :] if (a ^ b).bit_count() <= 2}
    assert {tuple(sorted(p)) for p in found} == expected


@pytest.mark.parametrize("pass_chars", [10**6, 1])
def test_benchmark_passages(spark, odd_documents, pass_chars):
    before = _texts(odd_documents)
    items = [(1, " ".join(before[1].split()[10:40])), (20, "ONE"), (3, None), (None, before[6]), (4, ""), (5, before[11][:400])]
    benchmark = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    found = passage_matches(odd_documents, benchmark, "match", pass_chars=pass_chars)
    got = {r["doc_id"]: r for r in found.withColumn("bad", is_contaminated("match")).collect()}
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for doc, text in before.items():
        words = word.findall((text or "").encode().lower())
        hit, names = set(), set()
        for item, passage in items:
            sought = word.findall((passage or "").encode().lower()) if item else []
            size = min(13, len(sought))
            for j in range(len(sought) - size + 1 if size else 0):
                for i in range(len(words) - size + 1):
                    if words[i : i + size] == sought[j : j + size]:
                        hit.update(range(i, i + size))
                        names.add(str(item))
        row = got[doc]["match"]
        assert (row["n_words"], row["hits"], row["items"]) == (len(words), sorted(hit), sorted(names)), doc
        assert got[doc]["bad"] == (len(hit) > 0 and 20 * len(hit) >= len(words))
    assert got[1]["match"]["longest_match"] == 30 and got[1]["match"]["longest_at"] == 10
    kept = without_contaminated(odd_documents, benchmark)
    assert kept.columns == odd_documents.columns
    assert set(_texts(kept)) == {d for d, r in got.items() if not r["bad"]}


def test_empty_tables(spark, odd_documents):
    none = odd_documents.where(F.lit(False))
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert near_duplicates(none).count() == 0
    assert cut_repeats(none).count() == 0
    assert without_contaminated(none, benchmark).count() == 0
    assert without_contaminated(odd_documents, benchmark).count() == odd_documents.count()


@pytest.mark.parametrize("size", [4, 64, 4096])
def test_linked_fingerprints_equal_comparing_all(spark, size):
    pick = random.Random(size)
    prints = [pick.getrandbits(64) for _ in range(400)]
    # Crowds that share a piece of their bits, and near copies of some fingerprints.
    prints += [prints[0] & ~0xFFFFF | pick.getrandbits(20) for _ in range(200)]
    prints += [prints[i] ^ 1 << pick.randrange(64) ^ 1 << pick.randrange(64) for i in range(100)]
    prints = sorted(set(prints))
    rows = [(p - (1 << 64) if p >> 63 else p,) for p in prints]
    links = near_fingerprints(spark.createDataFrame(rows, "bits long"), size=size).collect()

    def groups(pairs):
        root = {p: p for p in prints}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {p: new if r == old else r for p, r in root.items()}
        found = {}
        for p, r in root.items():
            found.setdefault(r, set()).add(p)
        return {frozenset(g) for g in found.values()}

    near = [(a, b) for i, a in enumerate(prints) for b in prints[:i] if (a ^ b).bit_count() <= 2]
    assert all(((r["a"] ^ r["b"]) & (1 << 64) - 1).bit_count() <= 2 for r in links)
    assert groups((r["a"] % (1 << 64), r["b"] % (1 << 64)) for r in links) == groups(near)
