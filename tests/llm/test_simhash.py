"""Near-duplicate components against all pairs, and odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starmart.llm import simhash
from starmart.llm.graph import connected_components


def smallest_reachable(nodes, linked):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize("block_rows", [8192, 40])
def test_links_connect_what_all_pairs_connect(spark, block_rows):
    draw = random.Random(3)
    prints = {draw.getrandbits(64) for _ in range(150)}
    for seed in list(prints)[:8]:  # families of near fingerprints, one of them large
        for _ in range(120 if seed == min(list(prints)[:8]) else 4):
            seed ^= 1 << draw.randrange(24) | 1 << draw.randrange(64)
            prints.add(seed)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame(list(zip(signed, range(len(prints)))), "simhash long, id long")
    found = connected_components(simhash.fingerprint_links(table, 4, block_rows)).collect()
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 4]
    expected = smallest_reachable(range(len(prints)), pairs)
    assert {r["node"]: r["component"] for r in found} == {n: expected[n] for pair in pairs for n in pair}


def test_odd_rows_have_defined_components(spark):
    rows = [(5, None, "x"), (3, "", "x"), (9, " \t", "y"), (8, "one two", "x"), (2, "ONE  two", "x"), (2, "one two", "x"), (None, "one two", "z"),
            (1, "word " * 60_000, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()), key=str)
    assert got == sorted([(5, 3), (3, 3), (9, 3), (8, 2), (2, 2), (2, 2), (None, 2), (1, 1)], key=str)
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_bits_are_majorities_of_shingle_hashes():
    import xxhash

    hashes = [xxhash.xxh64_intdigest(s, 42) for s in (b"a b c d", b"b c d e", b"c d e a")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > 3)
    assert np.int64(simhash.fingerprint("A b\tC d  e a")).view(np.uint64) == expected
