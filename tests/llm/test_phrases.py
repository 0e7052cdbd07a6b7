import random
import re
from collections import Counter

import numpy as np
import pytest

from cellflow.llm import phrases
from cellflow.llm.phrases import count_beginnings, mine_phrases

from .corpus import odd_rows, table


def plain(rows, min_count, top=2000, covered=100):
    """Every run of up to five words counted as a string tuple."""
    runs, words = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            own = [w for w in re.split("[ \t]+", piece) if w]
            words[lang] += len(own)
            runs.update((lang, *own[i: i + k]) for i in range(len(own)) for k in range(1, 6) if i + k <= len(own))
    kept = []
    frequent = [p for p, a in runs.items() if len(p) > 2 and a >= min_count]
    longer = Counter()
    for lang, *run in frequent:
        for i in range(len(run)):
            for j in range(i + 2, len(run) + 1):
                if j - i < len(run):
                    longer[(lang, *run[i:j])] = max(longer[(lang, *run[i:j])], runs[(lang, *run)])
    for lang, *run in frequent:
        a, n = runs[(lang, *run)], words[lang]
        if 100 * longer[(lang, *run)] >= covered * a:
            continue
        cuts = [(runs[(lang, *run[:k])], runs[(lang, *run[k:])]) for k in range(1, len(run))]
        score, _, left, right = min((1000 * a * n // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        kept.append((lang, -score, -a, " ".join(run).encode(), left, right, n))
    out = []
    for lang in words:
        for rank, (_, score, a, phrase, left, right, n) in enumerate(sorted(k for k in kept if k[0] == lang)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


def made_up_texts(rng, n):
    """Texts with set phrases, a very common pair followed by anything, a whole passage in many, and overlaps."""
    vocabulary = [a + b for a in "ta ri mö len".split() for b in "ku var epi ß".split()]
    rows = []
    for i in range(n):
        parts = []
        for _ in range(rng.randint(0, 12)):
            parts += rng.choice([["New", "york", "City"], ["so", "to", rng.choice(vocabulary)], ["la"] * rng.randint(1, 6),
                                 ["one two three four five six seven"], [rng.choice(vocabulary)], ["end."], ["a,b"], ["x\ty\x0b"], ["\x1cz"]])
        rows.append((" ".join(parts), rng.choice(["en", "en", "de", None])))
    return rows


@pytest.mark.parametrize("together, block", [(500_000, 4 << 20), (3, 100)])
def test_equals_plain_counts(spark, monkeypatch, together, block):
    """Also with pointers of common beginnings dealt by more words, and with texts cut into small blocks."""
    monkeypatch.setattr(phrases, "BLOCK_BYTES", block)
    if together == 3:
        monkeypatch.setattr(phrases, "LEAST_TOGETHER", together)
    rows = made_up_texts(random.Random(1), 300)
    docs = spark.createDataFrame([(*r, "x", 1, 2) for r in rows], "text string, lang string, words string, n int, f int")
    got = sorted(tuple(r) for r in mine_phrases(docs, min_count=8).collect())
    assert got == plain(rows, 8)
    if together != 3:
        short = sorted(tuple(r) for r in mine_phrases(docs, min_count=5, top=7, covered_percent=60).collect())
        assert short == plain(rows, 5, 7, 60)


def test_quicksort_counts_equal_plain_counts():
    rng = np.random.default_rng(2)
    rows = rng.integers(1, 4, (500, 5))
    rows[np.arange(5) >= rng.integers(2, 6, 500)[:, None]] = 0
    n = rng.integers(1, 5, 500)
    want = Counter()
    for row, times in zip(rows.tolist(), n.tolist()):
        for k in range(2, 6):
            if row[k - 1]:
                want[tuple(row[:k])] += times
    got = {tuple(rows[i, :k].tolist()): total for i, k, total in count_beginnings(rows, n, 20)}
    assert got == {p: c for p, c in want.items() if c >= 20}


def test_scores_beyond_64_bits(spark):
    """The numbers are made up; their products have up to 100 bits."""
    sql = "SELECT (1000 * cast(a AS decimal(19,0)) * cast(n AS decimal(19,0))) div (cast(l AS decimal(19,0)) * cast(r AS decimal(19,0))) s"
    a, n, left, right = 987654321987, 9876543219876543, 1987654321987, 2987654321988
    assert spark.sql(f"{sql} FROM VALUES ({a}L, {n}L, {left}L, {right}L) t(a, n, l, r)").first()["s"] == 1000 * a * n // (left * right)


def test_odd_rows_and_empty_table(spark):
    got = sorted(tuple(r) for r in mine_phrases(table(spark, odd_rows()), lang_col="source", min_count=2).collect())
    assert got == plain([(r[1], r[2] if len(r) > 2 else "a") for r in odd_rows()], 2)
    assert mine_phrases(table(spark, []), lang_col="source").count() == 0
