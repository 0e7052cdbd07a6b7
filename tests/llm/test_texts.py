"""Operators that are checked against a plain replay of their rules."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellflow.llm.fingerprints import Sketch, compare_with_next
from cellflow.llm.line_dedup import LineStore, document_lines, drop_repeated_lines
from cellflow.llm.mixing import mix_sources, words
from cellflow.llm.personal_data import BASE_KINDS, find_personal_data, find_spans
from cellflow.llm.token_files import BLOCK_IDS, WordEncoder, pack, read_token_files, unpack, write_token_files
from cellflow.session import scratch_path

from .corpus import odd_rows, sentence, table


def by_id(row):
    return -(1 << 63) if row[0] is None else row[0]


def test_fingerprints_follow_the_next_document(spark):
    rows = sorted(odd_rows(), key=by_id)
    got = compare_with_next(table(spark, odd_rows())).collect()
    want = []
    for (key, text, *_), (_, following, *_) in zip(rows, rows[1:] + rows[:1]):
        text, half = text or "", len(text or "") // 2
        edited = text[: len(text) - half] + (following or "")[:half]
        want.append((str(key), len(text), hashlib.sha256(edited.encode()).hexdigest(), str(Sketch.of(text))))
    assert sorted((str(r["doc_id"]), r["n_chars"], r["edited_sha256"], r["fingerprint"]) for r in got) == sorted(want)
    assert compare_with_next(table(spark, [])).count() == 0


def test_sketch_estimates_containment_of_unequal_texts():
    rng = random.Random(3)
    whole = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=130_000))
    part = whole[5_000:30_000]
    small, large = Sketch.of(part), Sketch.of(whole)
    assert small.compare(large)[1] == 1.0
    assert abs(small.compare(large)[0] - len(part) / len(whole)) < 0.05
    assert str(Sketch.parse(str(large))) == str(large)
    assert small.merge(large).compare(large) == (1.0, 1.0)


def test_repetitive_texts_are_alike_only_if_they_share_shingles():
    letters = [Sketch.of(c * 3_000) for c in "abcdefghijklmnopqrstuvwxyz"]
    assert all(len(s.values) == 1 for s in letters)
    assert {a.compare(b)[0] for a in letters for b in letters if a is not b} == {0.0}
    assert Sketch.of("a" * 3_000).compare(Sketch.of("a" * 5_000)) == (1.0, 1.0)
    assert Sketch.of("").compare(Sketch.of("")) == (1.0, 1.0)


@pytest.mark.parametrize("batches", [1, 4])
def test_lines_stay_in_their_first_document(spark, batches):
    rng = random.Random(5)
    pool = [sentence(rng, 4) for _ in range(30)] + ["short", "", "  ÀÉ é  ", "Tail of a Line "]
    rows = [(i, "\n".join(rng.choices(pool, k=rng.randint(0, 9)))) for i in range(60)] + odd_rows()[1:5]
    rows = list({r[0]: r for r in rows}.values())
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    first = {}
    for i, text, *_ in sorted(rows):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    want = {i: "\n".join(x for x in (text or "").split("\n") if len(key(x)) < 10 or first[key(x)] == i) for i, text, *_ in rows}
    got = drop_repeated_lines(table(spark, rows), batches=batches).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want


def test_line_store_continues_after_compaction(spark):
    store = LineStore(spark)
    for i in range(5):
        docs = table(spark, [(i, f"line number {i} of all\nthe very same line")]).selectExpr("doc_id as _id", "text as _text")
        repeats, store = store.add(document_lines(docs))
        assert repeats.count() == (i > 0)
    assert sorted(r.level for r in store.runs) == [0, 1]
    path = scratch_path(spark, "store")
    store.save(path)
    assert LineStore.load(spark, path).known().count() == 6


def test_personal_data_matches_plain_patterns():
    kinds = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(?:\.[0-9]+){3}",
             "card": r"[0-9](?:[ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}

    def luhn(digits):
        return sum(int(d) if i % 2 == 0 else (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)] for i, d in enumerate(digits[::-1])) % 10 == 0

    valid = {"email": lambda s: True, "ip": lambda s: all(int(p) < 256 for p in s.split(".")),
             "card": lambda s: 16 <= len(d := re.sub("[^0-9]", "", s)) <= 19 and luhn(d),
             "phone": lambda s: 8 <= len(re.sub("[^0-9]", "", s)) <= 15}
    rng = random.Random(6)
    for _ in range(20_000):
        text = "".join(rng.choice(rng.choice(["ab@.", "12.", "0123456789 -", "+1 ()-9.", "é1@ .-"])) for _ in range(rng.randint(0, 40)))
        want = [(k, *m.span()) for k in BASE_KINDS for m in re.finditer(kinds[k], text) if valid[k](m[0])]
        assert [tuple(s[:3]) for s in find_spans(text) if s.kind in BASE_KINDS] == want


def test_uncertain_personal_data_needs_checksum_or_context():
    # Invented numbers; the account number is the standard's own published example.
    assert [s.kind for s in find_spans("pay to GB82 WEST 1234 5698 7654 32 today")] == ["iban"]
    assert find_spans("pay to GB83 WEST 1234 5698 7654 32 today") == []
    assert find_spans("part 219-09-9999 of") == []
    assert [s.kind for s in find_spans("SSN 219-09-9999")] == ["social_security"]


def test_account_numbers_end_before_following_capitals():
    # Well-known sample numbers, in sentences made up for this test.
    plain, spaced, other = "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "NO9386011117947"
    for text, expected in [(f"{plain} BIC COBADEFFXXX", [plain]), (f"to {spaced} EUR 250", [spaced]), (f"{other} 2024 01 31", [other]),
                           (f"{plain} {spaced}", [plain, spaced]), (f"REF AB12 {plain} BIC", [plain]), (f"{plain}X", [])]:
        assert [text[s.start: s.end] for s in find_spans(text) if s.kind == "iban"] == expected


def test_personal_data_keeps_every_row(spark):
    assert find_personal_data(table(spark, odd_rows())).count() == len(odd_rows())


def test_mix_meets_its_targets_despite_one_very_long_document(spark):
    rng = random.Random(8)
    for seed in range(3):
        rows = [(i, "w " * rng.randint(5, 15), "a") for i in range(2000)] + [(5000, "w " * 12_000, "a"), (7, "w " * 9, "a")]
        mixed, _, targets = mix_sources(table(spark, rows), F.array("source"), words(F.col("text")), seed=seed)
        taken = mixed.select("row.doc_id", "size", "passes").collect()
        assert len(taken) == len(rows) and len({r["passes"] for r in taken if r["doc_id"] == 7}) == 1
        assert 0 <= targets["a"] - sum(r["size"] * r["passes"] for r in taken) < 15


def test_packed_ids_round_trip():
    rng = np.random.default_rng(7)
    for n in (0, 1, BLOCK_IDS, BLOCK_IDS + 3):
        ids = rng.integers(0, 2**32, n, dtype=np.uint32)
        assert np.array_equal(unpack(pack(ids)), ids)


def test_token_files_hold_what_the_tokenizer_says(spark):
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        source = file.read()
    tokenizer = tokenizers.Tokenizer.from_str(source)
    rows = odd_rows() + [(20, "Don't  <|endoftext|> ΑΣ\x85x\xa0y ²½ 中文 \x1c 🎉 É")]
    path = scratch_path(spark, "tokens")
    write_token_files(table(spark, rows), path, source, 1)
    got = {str(r["doc_id"]): (r["start"], zlib.crc32(r["ids"])) for r in read_token_files(spark, path).collect()}
    start, want = 0, {}
    for key, text, *_ in sorted(rows, key=by_id):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want[str(key)] = (start, zlib.crc32(ids.tobytes()))
        start += len(ids)
    del want["7"], got["7"]  # one id twice: two places
    assert got == want


def test_new_words_reach_the_tokenizer_in_short_runs():
    """Its time per word grows with the length of the text; known words are not encoded again."""
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    real, runs = encoder.tokenizer, []
    encoder.tokenizer = type("Counting", (), {"encode": lambda _, text, **kw: runs.append(text.split()) or real.encode(text, **kw)})()
    texts = [" ".join(f"new{i}" for i in range(200)), "new1 other new1", "", "other new199"]
    want = [np.array(real.encode(t, add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    assert encoder.encode(texts) == want and encoder.encode(texts[::-1]) == want[::-1]
    assert max(map(len, runs)) <= 32 and sum(map(len, runs)) == 201


def test_encoder_forgets_rare_words_and_keeps_frequent_ones():
    tokenizers = pytest.importorskip("tokenizers")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = WordEncoder(file.read(), known_words=50)
    real, seen = encoder.tokenizer, []
    encoder.tokenizer = type("Counting", (), {"encode": lambda _, text, **kw: seen.extend(text.split()) or real.encode(text, **kw)})()
    for i in range(100):
        text = " ".join(["often", *(f"rare{i}x{j}" for j in range(10)), "often"])
        assert encoder.encode([text]) == [np.array(real.encode(text, add_special_tokens=False).ids, "<u4").tobytes()]
        assert len(encoder.known) + len(encoder.older) <= 2 * (50 + 11)
    assert seen.count("often") == 1 and len(seen) == 1001
