import random

import numpy as np
import xxhash

from riskwire.llm import simhash
from riskwire.llm.components import component_ids


def brute_groups(nodes, close):
    """Smallest reachable node of each, by repeated passes over all pairs."""
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if close(a, b) and least[a] != least[b]:
                    least[a] = least[b] = min(least[a], least[b])
                    changed = True
    return least


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def test_fingerprint_is_the_majority_of_the_shingles(monkeypatch):
    text = "The cat  sat on\nthe mat and the cat sat on THE mat"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.simhash(text.encode(), 3) == signed(want)
    monkeypatch.setattr(simhash, "SEGMENT", 4)
    assert simhash.simhash(text.encode(), 3) == signed(want)
    assert simhash.simhash(b"One two", 3) == signed(xxhash.xxh64_intdigest("one two", 42))
    assert simhash.simhash(b" \n", 3) == 0


def test_links_join_what_all_pairs_join(spark, monkeypatch):
    rnd = random.Random(7)
    prints = {rnd.getrandbits(64) for _ in range(15)}
    for p in list(prints):
        for _ in range(12):
            p ^= (1 << rnd.randrange(64)) | (1 << rnd.randrange(64))
            prints.add(p)
    prints = sorted(prints)
    table = spark.createDataFrame([(i, signed(p)) for i, p in enumerate(prints)], "node long, fingerprint long")
    for bits in (1, 2):
        want = brute_groups(range(len(prints)), lambda a, b, bits=bits: (prints[a] ^ prints[b]).bit_count() <= bits)
        for crowd in (64, 2):  # the second sends nearly all over common neighbours
            monkeypatch.setattr(simhash, "CROWD", crowd)
            found = simhash.links(table, bits, 2 * bits + 1)
            assert all((prints[r.a] ^ prints[r.b]).bit_count() <= bits for r in found.collect())
            groups = dict(map(tuple, component_ids(found).collect()))
            assert {n: groups.get(n, n) for n in want} == want


def test_documents_with_odd_rows(docs):
    text = " ".join(f"w{i}" for i in range(400))
    table = docs([(5, text), (3, text.upper()), (9, text.replace("w7 ", "other ", 1)), (1, None), (2, ""), (8, "alone here")])
    found = {r.doc_id: r for r in simhash.near_duplicates(table).collect()}
    assert found[5].component_id == found[3].component_id == 3
    assert found[1].component_id == found[2].component_id == 1 and found[1].fingerprint == "0" * 16
    assert found[8].component_id == 8 and len(found) == 6
    assert simhash.near_duplicates(docs([])).count() == 0


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(1)
    chain = list(range(100, 160))
    rnd.shuffle(chain)
    pairs = [*zip(chain, chain[1:], strict=False), *((7, i) for i in range(8, 60)), (7, 7), (None, 3), (200, 199), (199, 200)]
    found = dict(map(tuple, component_ids(spark.createDataFrame(pairs, "a long, b long")).collect()))
    assert found == {i: 100 for i in chain} | {i: 7 for i in range(7, 60)} | {199: 199, 200: 199}
    assert component_ids(spark.createDataFrame([], "a long, b long")).count() == 0
    assert np.all([v <= k for k, v in found.items()])
