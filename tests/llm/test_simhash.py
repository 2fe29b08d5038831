import random

import xxhash
from pyspark.sql import functions as F

from hybridrec.llm import simhash


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest id of each connected group of (id, fingerprint) pairs, by comparing all of them."""
    group = {i: i for i, _ in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, x in prints:
        for j, y in prints:
            if i < j and bin(x ^ y).count("1") <= 2:
                a, b = sorted((root(i), root(j)))
                group[b] = a
    return {i: root(i) for i, _ in prints}


def test_documents_against_all_pairs(spark, small, texts):
    got = {r.doc_id: r for r in simhash.near_copy_groups(spark, small).collect()}
    expected = {i: plain_fingerprint(t) for i, t in texts.items()}
    assert {i: int(r.fingerprint, 16) for i, r in got.items()} == expected
    assert {i: r.component_id for i, r in got.items()} == plain_groups(list(expected.items()))


def test_links_of_random_and_crowded_fingerprints(spark):
    draw = random.Random(5)
    prints = set()
    for _ in range(40):  # small clouds, some on a chain of single bits
        x = draw.getrandbits(64)
        for _ in range(6):
            prints.add(x)
            x ^= 1 << draw.randrange(64)
            x ^= 1 << draw.randrange(64) if draw.random() < 0.5 else 0
    crowd = draw.getrandbits(64)
    for _ in range(300):  # many fingerprints with equal halves
        prints.add(crowd ^ draw.getrandbits(3) << 40 ^ draw.getrandbits(9) << 3)
    signed = sorted(x - (1 << 64) if x >> 63 else x for x in prints)
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    links = [(r.a, r.b) for r in simhash.close_fingerprints(table).collect()]
    assert all(bin((a ^ b) & (1 << 64) - 1).count("1") <= 2 for a, b in links)
    group = {x: x for x in signed}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for a, b in links:
        a, b = sorted((root(a), root(b)))
        group[b] = a
    assert {x: root(x) for x in signed} == plain_groups([(x, x & (1 << 64) - 1) for x in signed])


def test_odd_rows(odd_docs, no_docs):
    got = [(r.doc_id, r.fingerprint, r.component_id) for r in simhash.near_copies(odd_docs).collect()]
    assert len(got) == odd_docs.count()
    by_id = {i: (f, c) for i, f, c in got if i is not None}
    assert by_id[4] == by_id[5] == by_id[6] == (0, 4)
    assert by_id[7][1] == by_id[8][1] == 7
    assert by_id[1][1] == by_id[3][1] == 1
    assert {c for i, _, c in got if i is None} == {1, 4}
    assert simhash.near_copies(no_docs).count() == 0


def test_numeric_types_of_ids_are_kept(spark):
    docs = spark.createDataFrame([("b", "one two"), ("a", "One two")], "doc_id string, text string")
    assert {r.component_id for r in simhash.near_copies(docs).collect()} == {"a"}
    assert simhash.near_copies(docs).where(F.col("fingerprint") == 0).count() == 0
