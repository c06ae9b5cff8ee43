"""Mixing overlapping sources to target weights by min-cost flow.

Each document belongs to one or more sources; its membership pattern is the set of
them. Documents are first added up by pattern. A min-cost flow then routes the
patterns' words to the sources' quotas: a pattern's first copy is free and each
further one costs more, so documents repeat only where fresh text runs out, and
as evenly as possible. Last, a seeded hash of the id chooses the documents that
make up each routed amount, up to half a document.

The flow's size depends on the number of patterns and sources, not of documents.

Results: null and empty texts have size 0 and are never taken. A null source is a
source of its own, ordered last. Rows that repeat an id are separate documents.
Reruns over the same rows choose the same documents.
"""

from __future__ import annotations

from collections import deque

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from capindex.llm.texts import WORD_PATTERN, stored

WEIGHTS = (1, 2, 3)
MOST_COPIES = 3


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def capped_targets(sizes: list[int], weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> list[float]:
    """Each source's target: the total of all sizes shared by weight, where no
    source gets more than ``most`` times its size and the excess is shared among
    the others by weight."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, left, open_ = [0.0] * len(sizes), float(sum(sizes)), set(range(len(sizes)))
    while open_:
        total = sum(weight[i] for i in open_)
        over = {i for i in open_ if left * weight[i] / total > most * sizes[i]}
        for i in over or open_:
            targets[i] = float(most * sizes[i]) if over else left * weight[i] / total
        if not over:
            break
        left -= sum(most * sizes[i] for i in over)
        open_ -= over
    return targets


def route(supply: dict, quotas: dict, most: int = MOST_COPIES) -> dict[tuple, int]:
    """Words that each pattern (a tuple of sources) gives to each source, at the
    least cost: successive shortest paths where the n-th copy of a pattern's
    words costs n - 1 a word."""
    nodes = ["start", "end", *(("pattern", p) for p in supply), *(("source", s) for s in quotas)]
    number = {node: i for i, node in enumerate(nodes)}
    edges: list[list] = []  # from, to, capacity left, cost; each followed by its reverse
    leaving: list[list[int]] = [[] for _ in nodes]

    def connect(a, b, capacity: int, cost: int) -> int:
        for x, y, c, k in ((a, b, capacity, cost), (b, a, 0, -cost)):
            leaving[number[x]].append(len(edges))
            edges.append([number[x], number[y], c, k])
        return len(edges) - 2

    given = {}
    for pattern, size in supply.items():
        for copy in range(most):
            connect("start", ("pattern", pattern), size, copy)
        for source in pattern:
            given[pattern, source] = connect(("pattern", pattern), ("source", source), size * most, 0)
    for source, quota in quotas.items():
        connect(("source", source), "end", quota, 0)
    while True:
        cost, through, waiting = {0: 0}, {}, deque([0])
        while waiting:
            at = waiting.popleft()
            for e in leaving[at]:
                _, to, capacity, price = edges[e]
                if capacity and cost[at] + price < cost.get(to, float("inf")):
                    cost[to], through[to] = cost[at] + price, e
                    waiting.append(to)
        if 1 not in through:
            return {pair: edges[e + 1][2] for pair, e in given.items()}
        path, at = [], 1
        while at:
            path.append(through[at])
            at = edges[through[at]][0]
        amount = min(edges[e][2] for e in path)
        for e in path:
            edges[e][2] -= amount
            edges[e ^ 1][2] += amount


def mix_sources(
    df: DataFrame,
    sources: Column,
    weights: tuple[int, ...] = WEIGHTS,
    most: int = MOST_COPIES,
    seed: int = 0,
) -> tuple[DataFrame, DataFrame]:
    """Choose how often each row of ``df`` (doc_id, text) enters the mix.

    ``sources`` is the array of a row's sources; a null in it means the unnamed
    source. Returns the rows with mix_size (words), mix_sources, copies and taken
    (words, repeats counted), and the quotas: source, source_size, target.
    """
    place = F.xxhash64(F.lit(seed), "doc_id", "text")
    measured = df.withColumns(
        {
            "mix_size": word_count(F.col("text")),
            "mix_sources": F.array_sort(F.array_distinct(sources)),
            "mix_place": place,
            "mix_range": F.shiftrightunsigned(place, 52),
        }
    )
    ranges = stored(measured.groupBy("mix_sources", "mix_range").agg(F.sum("mix_size").alias("range_size")), "mix_ranges")
    patterns = {
        tuple(r["mix_sources"]): r["size"]
        for r in ranges.groupBy("mix_sources").agg(F.sum("range_size").alias("size")).collect()
    }
    names = sorted({s for p in patterns for s in p}, key=lambda s: (s is None, s or ""))
    sizes = [sum(size for p, size in patterns.items() if s in p) for s in names]
    targets = capped_targets(sizes, weights, most)
    # A document of several sources counts in the size of each, but is shared out once.
    share = sum(patterns.values()) / max(1, sum(sizes))
    routed = route(patterns, {s: round(t * share) for s, t in zip(names, targets)}, most)
    spark = df.sparkSession
    wanted = spark.createDataFrame(
        [(list(p), size, sum(routed[p, s] for s in p)) for p, size in patterns.items()],
        "mix_sources array<string>, pattern_size long, wanted long",
    )
    quotas = spark.createDataFrame(
        [(s, size, t * share) for s, size, t in zip(names, sizes, targets)],
        "source string, source_size long, target double",
    )
    return take_documents(measured, ranges, wanted, most), quotas


def take_documents(measured: DataFrame, ranges: DataFrame, wanted: DataFrame, most: int) -> DataFrame:
    """Choose documents for each pattern's wanted words, whole copies first.

    Documents lie on a line in the order of their hash. The sums of the line's
    ranges tell where the wanted amount ends, so no task orders a whole source.
    """
    full = F.when(F.col("pattern_size") > 0, F.floor(F.col("wanted") / F.col("pattern_size"))).otherwise(0)
    before = F.sum("range_size").over(Window.partitionBy("mix_sources").orderBy("mix_range")) - F.col("range_size")
    starts = ranges.join(wanted, "mix_sources").select(
        "mix_sources",
        "mix_range",
        before.alias("before"),
        full.alias("full"),
        (F.col("wanted") - full * F.col("pattern_size")).alias("rest"),
    )
    within = Window.partitionBy("mix_sources", "mix_range").orderBy("mix_place", "doc_id")
    end = F.col("before") + F.sum("mix_size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    # The last document is taken if at least half of it is wanted.
    again = (F.col("full") < most) & (end - F.col("mix_size") / 2 <= F.col("rest"))
    copies = F.when(F.col("mix_size") > 0, F.col("full") + again.cast("int")).otherwise(0).cast("int")
    return (
        measured.join(starts, ["mix_sources", "mix_range"])
        .withColumn("copies", copies)
        .withColumn("taken", F.col("copies") * F.col("mix_size"))
        .drop("mix_place", "mix_range", "before", "full", "rest")
    )
