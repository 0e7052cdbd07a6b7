"""Mix overlapping sources to target amounts of words.

Documents that belong to the same sources are alike for this purpose, so they
are first added up by membership pattern. A minimum-cost flow then routes the
words of each pattern to the quotas of its sources. A second pass over the same
words costs more than a first, so repeats are spread as thinly as the targets
allow. Last, documents are chosen in a seeded order until each pattern's flow
is met.
"""

from __future__ import annotations

from collections import defaultdict

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import materialize
from .mincostflow import Network

WEIGHTS = (5, 2, 1)
TOTAL = 1.5
MAX_PASSES = 2
SEED = 17
# Documents whose sizes are fitted one by one at the end of a pattern's flow.
POOL = 256
MAX_BINS = 1 << 16


def words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def share_out(sizes: dict, weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL,
              max_passes: int = MAX_PASSES) -> dict:
    """Target words per source: ``total`` times all words, shared by weight.

    Weights go round the sources in order of name, null last. A target stops at
    ``max_passes`` times its source's size, and what is left over goes to the
    other sources by weight until none is above.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, target = total * sum(sizes.values()), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if weight[s] * unit >= max_passes * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in open_sources}
        target |= {s: float(max_passes * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_sources -= full
    return target


def route(patterns: dict[tuple, int], targets: dict, max_passes: int = MAX_PASSES) -> dict[tuple, int]:
    """Words to take from each pattern (a tuple of sources) so that the sources' targets are met.

    Pass n over a pattern's words costs 2n - 1 per word.
    """
    net = Network()
    for pattern, size in patterns.items():
        for n in range(max_passes):
            net.add("start", ("pattern", pattern), size, 2 * n + 1)
        for source in pattern:
            net.add(("pattern", pattern), ("source", source), max_passes * size, 0)
    for source, target in targets.items():
        net.add(("source", source), "end", round(target), 0)
    net.solve("start", "end")
    taken: dict[tuple, int] = defaultdict(int)
    for (a, b), flow in net.flows().items():
        if a == "start":
            taken[b[1]] += flow
    return taken


def mix_sources(docs: DataFrame, sources: Column, size: Column, id_col: str = "doc_id",
                weights: tuple[float, ...] = WEIGHTS, total: float = TOTAL, max_passes: int = MAX_PASSES,
                seed: int = SEED) -> tuple[DataFrame, dict, dict]:
    """How often the mix takes each document.

    ``sources`` is an array of the sources that a document belongs to (its
    order does not matter; null names are a source of their own, a null or
    empty array is the null source). Returns every row of ``docs`` as ``row``
    with its ``size`` and ``passes`` (0 to ``max_passes``), and the sizes and
    targets of the sources. Whole documents are taken, so a source can miss its target by
    a part of a small document. Reruns choose the same documents. Rows that
    repeat an id are chosen together or not at all.
    """
    spark = docs.sparkSession
    named = F.array_sort(F.array_distinct(F.coalesce(sources, F.array())))
    pattern = F.when(F.size(named) == 0, F.array(F.lit(None).cast("string"))).otherwise(named)
    rows = docs.select(F.struct("*").alias("row"), pattern.alias("_in"), size.alias("size"), F.xxhash64(F.lit(seed), id_col).alias("_draw"))
    # Everything but the last step reads these narrow rows instead of the texts.
    narrow = materialize(rows.select("_in", "size", "_draw"))
    groups = narrow.groupBy("_in").agg(F.sum("size").alias("words"), F.count(F.lit(1)).alias("n")).collect()
    patterns = {tuple(g["_in"]): g["words"] for g in groups}
    sizes: dict = defaultdict(int)
    for pattern, n_words in patterns.items():
        for source in pattern:
            sizes[source] += n_words
    targets = share_out(sizes, weights, total, max_passes)
    taken = route(patterns, targets, max_passes)

    plan = []
    for g in groups:
        n_words, flow = g["words"], taken.get(tuple(g["_in"]), 0)
        whole = min(max_passes, flow // n_words) if n_words else 0
        plan.append((list(g["_in"]), whole, flow - whole * n_words, max(1, min(MAX_BINS, g["n"] // POOL))))
    plan_table = spark.createDataFrame(plan, "_in array<string>, whole long, extra long, bins long")
    return _choose(rows, narrow, plan_table), dict(sizes), targets


def repeat_to_targets(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                      id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it, with its columns."""
    mixed, _, _ = mix_sources(docs, F.array(source_col), words(F.col(text_col)), id_col)
    return mixed.select("row", F.explode(F.array_repeat(F.lit(0), F.col("passes")))).select("row.*")


def _choose(rows: DataFrame, narrow: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``passes``: the whole passes of the pattern, and one more for documents drawn first.

    Documents fall into bins by a seeded hash. Bins are taken in turn until the
    next one would exceed the words still due; in that bin, single documents
    are taken from the longest down wherever they fit. If words are still due
    after it, the later bins follow in the same way, without the documents that
    are too long by now, until no document fits. What goes back to all rows are
    the bins taken in each turn and the documents chosen one by one.
    """
    pattern = F.to_json(F.struct("_in"), {"ignoreNullFields": "false"})
    plan = materialize(plan.withColumn("_pattern", pattern).drop("_in"))

    def place(df: DataFrame) -> DataFrame:
        return (df.withColumn("_pattern", pattern).drop("_in").join(F.broadcast(plan), "_pattern")
                .withColumn("_bin", F.pmod("_draw", "bins")))

    units = materialize(place(narrow).where("extra > 0").groupBy("_pattern", "_draw", "_bin")
                        .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))

    def fit(pool: pd.DataFrame) -> pd.DataFrame:
        due, chosen = pool["due"].iloc[0], []
        for draw, size in pool.sort_values(["size", "_draw"], ascending=False)[["_draw", "size"]].itertuples(index=False):
            if size <= due:
                due -= size
                chosen.append((draw, size))
        return pd.DataFrame(chosen, columns=["_draw", "size"]).assign(_pattern=pool["_pattern"].iloc[0])

    spark = rows.sparkSession
    upto = F.sum("words").over(Window.partitionBy("_pattern").orderBy("_bin"))
    # Per pattern, the words still due and the last bin that was looked at.
    state = {r["_pattern"]: (r["extra"], -1) for r in plan.where("extra > 0").collect()}
    turns: dict[str, list] = defaultdict(list)
    fitted = spark.createDataFrame([], "_draw long, size long, _pattern string")
    while state:
        now = spark.createDataFrame([(p, *s) for p, s in state.items()], "_pattern string, due long, after long")
        left = units.join(F.broadcast(now), "_pattern").where("_bin > after and size <= due")
        bins = left.groupBy("_pattern", "_bin").agg(F.sum("size").alias("words"), F.first("due").alias("due"))
        # The first bin that exceeds what is due, if any, and the words in the bins before it.
        ends = (bins.withColumn("upto", upto).groupBy("_pattern")
                .agg(F.min(F.when(F.col("upto") > F.col("due"), F.col("_bin"))).alias("last"),
                     F.coalesce(F.max(F.when(F.col("upto") <= F.col("due"), F.col("upto"))), F.lit(0)).alias("taken")).collect())
        cut = {}
        for r in ends:
            due, after = state[r["_pattern"]]
            turns[r["_pattern"]].append((after, MAX_BINS if r["last"] is None else r["last"], due))
            if r["last"] is not None:
                cut[r["_pattern"]] = (due - r["taken"], r["last"])
        state = {}
        if cut:
            at = spark.createDataFrame([(p, *c) for p, c in cut.items()], "_pattern string, due long, last long")
            pools = left.drop("due").join(F.broadcast(at), "_pattern").where("_bin = last").select("_pattern", "_draw", "size", "due")
            more = materialize(pools.groupBy("_pattern").applyInPandas(fit, fitted.schema))
            fitted = fitted.unionByName(more)
            used = {r["_pattern"]: r["n"] for r in more.groupBy("_pattern").agg(F.sum("size").alias("n")).collect()}
            state = {p: (due - used.get(p, 0), last) for p, (due, last) in cut.items() if due > used.get(p, 0)}

    turn_table = F.broadcast(spark.createDataFrame(
        list(turns.items()), "_pattern string, _turns array<struct<after:long,last:long,due:long>>"))

    def in_turn(size: Column) -> Column:
        return F.coalesce(F.exists("_turns", lambda t: (F.col("_bin") > t["after"]) & (F.col("_bin") < t["last"]) & (size <= t["due"])),
                          F.lit(False))

    # Rows that repeat an id go by their common size, which the single row does not tell.
    known = materialize(units.join(turn_table, "_pattern")
                        .join(fitted.select("_pattern", "_draw", F.lit(True).alias("_fits")), ["_pattern", "_draw"], "left")
                        .where("_fits or n > 1")
                        .select("_pattern", "_draw", (F.coalesce("_fits", F.lit(False)) | in_turn(F.col("size"))).alias("_known")))
    return (place(rows).join(turn_table, "_pattern", "left").join(known, ["_pattern", "_draw"], "left")
            .withColumn("passes", (F.col("whole") + F.coalesce("_known", in_turn(F.col("size"))).cast("int")).cast("int"))
            .drop("_pattern", "_draw", "_bin", "_turns", "_known", "whole", "extra", "bins"))
