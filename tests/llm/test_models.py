"""Learned operators by held-out accuracy, and the others against plain computations."""

import random

from pyspark.sql import functions as F

from cellflow.llm.decontamination import Matcher, find_benchmark_items, normalise, remove_contaminated
from cellflow.llm.html_text import EXAMPLES, block_tree, extract_main_text, main_text
from cellflow.llm.language_model import score_fluency
from cellflow.llm.mincostflow import Network
from cellflow.llm.mixing import mix_sources, repeat_to_targets, route, share_out, words
from cellflow.llm.quality import keep_good, score_quality

from .corpus import odd_rows, sentence, table


def edit_distance(pattern, text):
    """Fewest edits between the pattern and any part of the text, by the full table."""
    column = list(range(len(pattern) + 1))
    best = column[-1]
    for char in text:
        new = [0]
        for i, c in enumerate(pattern):
            new.append(min(column[i] + (c != char), column[i + 1] + 1, new[i] + 1))
        column, best = new, min(best, new[-1])
    return best


def test_matches_equal_the_full_distance_table():
    rng = random.Random(8)
    for _ in range(1500):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 25)))
        changed = "".join(rng.choice(["", c, c, c, c, c, "x" + c]) for c in pattern)
        text = "".join(rng.choices("abc", k=20)) + changed + "".join(rng.choices("abc", k=9))
        distance = edit_distance(pattern, text)
        assert Matcher([(1, pattern)], 0.2).search(text) == ({1: distance} if distance <= int(len(pattern) * 0.2) else {})


def test_leaks_are_found_and_removed(spark):
    rng = random.Random(9)
    item = sentence(rng, 30)
    docs = table(spark, odd_rows() + [(50, "before\n" + item.upper().replace(" ", "\n  ") + " after"), (51, item[20:])])
    bench = spark.createDataFrame([(1, item), (2, None), (3, ""), (None, "word")], "item_id long, text string")
    assert [tuple(r) for r in find_benchmark_items(docs, bench).collect()] == [(50, 1, 0)]
    assert normalise(None) == ""
    assert remove_contaminated(docs, bench).count() == docs.count() - 1
    assert find_benchmark_items(docs, bench.where("item_id = 2")).count() == 0


def test_quality_of_held_out_texts(spark):
    rng = random.Random(10)
    good = [(i, ". ".join(sentence(rng, 12).capitalize() for _ in range(5)) + ".") for i in range(0, 400, 2)]
    bad = [(i, " ".join(w.upper() + "!!$$" for w in sentence(rng, 40).split())) for i in range(1, 200, 2)]
    docs = table(spark, good + bad)
    labels = spark.createDataFrame([(i, int(i % 2 == 0)) for i, _ in good + bad if i % 3], "doc_id long, quality int")
    held = [r for r in score_quality(docs, labels).collect() if r["doc_id"] % 3 == 0]
    assert all((r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in held)
    kept = keep_good(docs, labels)
    assert kept.columns == docs.columns and kept.count() == len(good)
    assert score_quality(table(spark, odd_rows()), labels.limit(0)).count() == len(odd_rows())
    assert score_quality(table(spark, []), labels).count() == 0


def test_fluency_prefers_the_natural_order(spark):
    rng = random.Random(11)
    chain = ["the", "old", "boat", "drifts", "past", "a", "quiet", "green", "shore", "and"]
    rows = [(i, " ".join(chain[(i + j) % 10] for j in range(200))) for i in range(400)]
    mixed = [(1000 + i, " ".join(rng.sample(t.split(), 200))) for i, t in rows[:10]]
    got = {r["doc_id"]: r for r in score_fluency(table(spark, rows + mixed + odd_rows()[1:5])).collect()}
    assert min(got[i]["per_word"] for i in range(10, 20)) > max(got[1000 + i]["per_word"] for i in range(10))
    assert (got[2]["n_words"], got[2]["log_likelihood"], got[2]["per_word"]) == (0, 0.0, None)
    assert score_fluency(table(spark, [])).count() == 0


def test_targets_are_shared_by_weight_and_capped():
    assert share_out({"a": 100, "b": 100, None: 100}, (5, 2, 1), 1.5, 2) == {"a": 200.0, "b": 500 / 3, None: 250 / 3}
    assert share_out({}) == {}
    assert share_out({"a": 0}) == {"a": 0.0}


def test_flow_repeats_as_little_as_possible():
    taken = route({("a",): 100, ("a", "b"): 100, ("b",): 100}, {"a": 150, "b": 150})
    assert taken == {("a",): 100, ("a", "b"): 100, ("b",): 100}
    net = Network()
    for arc in (("s", "x", 4, 1), ("s", "y", 4, 5), ("x", "t", 3, 1), ("y", "t", 9, 1), ("x", "y", 9, 1)):
        net.add(*arc)
    assert net.solve("s", "t") == 8 and net.flows()["x", "y"] == 1


def test_mix_meets_its_targets_with_whole_documents(spark):
    rng = random.Random(12)
    docs = table(spark, [(i, sentence(rng, rng.randint(1, 60)), rng.choice(["a", "b", "c", None])) for i in range(1200)] + odd_rows())
    mixed, sizes, targets = mix_sources(docs, F.array("source"), words(F.col("text")))
    rows = mixed.select("row.source", "size", "passes").collect()
    assert len(rows) == docs.count() and {r["passes"] for r in rows} <= {0, 1, 2}
    for source, target in targets.items():
        assert sum(r["size"] * r["passes"] for r in rows if r["source"] == source) / target > 0.99
        assert sum(r["size"] * r["passes"] for r in rows if r["source"] == source) <= target + 1
    assert repeat_to_targets(docs).count() == sum(r["passes"] for r in rows)
    assert repeat_to_targets(table(spark, [])).columns == docs.columns


def test_tree_learns_its_examples():
    assert all(block_tree().decide(row[:-1]) == row[-1] for row in EXAMPLES)


def test_articles_beside_a_sidebar_or_with_telling_titles():
    body = "<p>" + "word " * 30 + "</p>"
    whole = ("word " * 30).strip()
    assert main_text(f'<div class="layout has-sidebar"><article>{body}</article><div class="sidebar">{body}</div></div>') == whole
    assert main_text(f'<article title="the hidden story">{body}</article><div hidden>{body}</div>') == whole


def test_main_text_of_pages(spark):
    # Invented pages.
    page = """<title>T</title><header>Site</header><nav><a href=/>Home</a></nav><div class="cookie-notice">We use</div>
      <article><h1>Head &amp; tail</h1><p>One <b>bo</b>ld<br>line<p title="a>b">Two &lt;3<script>var t="</p>";</script>
      <div class="comments"><p>A long comment by a reader of this page</div></article><footer>&copy; us</footer>"""
    assert main_text(page) == "Head & tail One bold line Two <3"
    assert main_text("<p>" + "word " * 50 + "<!-- open") == ("word " * 50).strip()
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", ""), (1, "u", page)], "page_id long, url string, html string")
    assert [r["n_chars"] for r in extract_main_text(pages).collect()] == [32, 0, 0, 32]
