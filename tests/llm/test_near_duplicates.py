import random

from cellflow.llm.near_duplicates import _texts_of, keep_one_of_each, near_duplicates

from .corpus import odd_rows, sentence, table


def word_runs(text, k=5):
    words = text.split()
    return {tuple(words[i: i + k]) for i in range(max(1, len(words) - k + 1))}


def edited(rng, text, n):
    words = text.split()
    for i in rng.sample(range(len(words)), n):
        words[i] = "changed" + str(rng.random())
    return " ".join(words)


def test_classes_equal_brute_force(spark):
    rng = random.Random(1)
    texts = []
    for _ in range(25):
        base = sentence(rng, rng.randint(60, 300))
        texts += [base] + [edited(rng, base, rng.choice([0, 0, 1, 1, 2, 30])) for _ in range(rng.randint(0, 5))]
    runs = [word_runs(t) for t in texts]
    likeness = {(i, j): len(runs[i] & runs[j]) / len(runs[i] | runs[j]) for i in range(len(texts)) for j in range(i)}
    parent = list(range(len(texts)))
    for (i, j), value in sorted(likeness.items()):
        if value >= 0.8:
            a, b = parent[i], parent[j]
            parent = [min(a, b) if p in (a, b) else p for p in parent]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, list(enumerate(texts)))).collect()}
    assert got == dict(enumerate(parent))


def test_large_group_around_one_original(spark):
    """Copies that are close to the original but less so to each other are all in its class."""
    rng = random.Random(2)
    base = sentence(rng, 400)
    rows = [(i, edited(rng, base, 7)) for i in range(200)] + [(500, base)] + [(600 + i, sentence(rng, 80)) for i in range(50)]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, rows)).collect()}
    assert {got[i] for i in [*range(200), 500]} == {0}
    assert all(got[600 + i] == 600 + i for i in range(50))


def test_pairs_inside_a_large_group_on_one_template(spark):
    """Documents on one template are too unlike to be linked, except for one true partner each."""
    rng = random.Random(3)
    template = sentence(rng, 400)
    rows = []
    for i in range(150):
        own = edited(rng, template, 4)
        rows += [(2 * i, edited(rng, own, 3)), (2 * i + 1, edited(rng, own, 3))]
    runs = [word_runs(text) for _, text in rows]
    partners = [i for i in range(0, 300, 2) if len(runs[i] & runs[i + 1]) >= 0.82 * len(runs[i] | runs[i + 1])]
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, rows)).collect()}
    assert len(partners) > 140 and len(set(got.values())) > 75
    assert [i for i in partners if got[i] != got[i + 1]] == []


def test_odd_rows(spark):
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates(table(spark, odd_rows())).collect()}
    assert got == {1: -3, 2: 2, 3: 2, 4: 2, 5: 5, 7: -3, 8: 8, 9: 9, -3: -3}
    kept = keep_one_of_each(table(spark, odd_rows()))
    assert kept.columns == table(spark, []).columns
    assert sorted((r["doc_id"] for r in kept.collect()), key=str) == sorted([-3, 2, 5, 8, 9, None], key=str)


def test_empty_table(spark):
    assert near_duplicates(table(spark, [])).count() == 0


def test_only_texts_to_compare_are_sent(spark):
    """They are picked where documents are read, not by a join that sends every text."""
    source = spark.createDataFrame([(i, f"text {i}") for i in (-7, 0, 1, 5, 1 << 40)], "_id long, _text string")
    members = spark.createDataFrame([(-7, 1), (5, 1), (5, 2), (1 << 40, 3)], "_id long, band long")
    found = _texts_of(members, source)
    assert "Exchange" not in found._jdf.queryExecution().executedPlan().toString()
    assert {r["_id"]: r["_text"] for r in found.collect()}.items() >= {(i, f"text {i}") for i in (-7, 5, 1 << 40)}
    assert found.where("_id = 1").isEmpty()
