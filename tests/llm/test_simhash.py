import random
import re

import numpy as np
import pytest
import xxhash

from cellflow.llm import simhash
from cellflow.llm.simhash import fingerprint, linked_classes, simhash_components

from .corpus import odd_rows, sentence, table


def plain_fingerprint(text):
    """Every bit counted on its own, over the shingles as strings."""
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = [w for w in re.split("[\x20\x09-\x0D]+", words) if w]
    shingles = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(marks):
    """The smallest mark reachable over pairs that differ in at most four bits."""
    marks = sorted(marks)
    bits = np.array(marks, np.int64).view(np.uint64)
    found = list(range(len(marks)))
    for i in range(len(marks)):
        for j in np.flatnonzero(np.bitwise_count(bits ^ bits[i]) <= 4):
            a, b = sorted((found[i], found[j]))
            found = [a if f == b else f for f in found]
    return {m: marks[f] for m, f in zip(marks, found)}


@pytest.mark.parametrize("block", [1 << 20, 40])
def test_fingerprints_equal_a_count_bit_by_bit(monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK_BYTES", block)
    rng = random.Random(1)
    texts = ["", " \n", "One", "one TWO\tthree", "a b c d", "É Ä \x0b word\x1c still one word", *(sentence(rng, n) for n in (5, 50, 300))]
    assert [fingerprint(t.encode()) for t in texts] == [plain_fingerprint(t) for t in texts]


def near(rng, mark, most):
    for bit in rng.sample(range(64), rng.randint(0, most)):
        mark ^= 1 << bit
    return mark - (1 << 64) if mark >> 63 else mark


@pytest.mark.parametrize("crowded", [0, 8, 64])
def test_classes_equal_brute_force(spark, monkeypatch, crowded):
    """Clusters tight and loose, with few and with many members in one bucket."""
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    rng = random.Random(2)
    marks = {near(rng, rng.getrandbits(64), 0) for _ in range(100)} | {0, -1, near(rng, 0, 4)}
    for size, most in ((150, 3), (150, 6), (60, 9), (5, 5)):
        centre = rng.getrandbits(64)
        marks |= {near(rng, centre, most) for _ in range(size)}
    got = linked_classes(spark.createDataFrame([(m,) for m in marks], "mark long"))
    assert {r["mark"]: r["class"] for r in got.collect()} == plain_classes(marks)


def test_odd_rows(spark):
    got = sorted(tuple(map(str, r)) for r in simhash_components(table(spark, odd_rows())).collect())
    marks = [np.array([plain_fingerprint(text)], np.uint64).view(np.int64)[0].item() for _, text, *_ in odd_rows()]
    classes = plain_classes(set(marks))
    first = {}
    for (key, *_), mark in zip(odd_rows(), marks):
        if key is not None:
            first[classes[mark]] = min(key, first.get(classes[mark], key))
    want = [(str(key), str(mark), str(first.get(classes[mark]))) for (key, *_), mark in zip(odd_rows(), marks)]
    assert got == sorted(want)


def test_empty_table(spark):
    assert simhash_components(table(spark, [])).count() == 0
