"""Mixing overlapping sources to target weights.

Documents that belong to the same set of sources are alike to the mix, so they are
added up by that set.  A minimum-cost flow then routes their words to the sources'
quotas, where a further copy of the same words costs more than the one before: nothing
is repeated while fresh text is left.  Seeded hashes choose the documents that make up
each share.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidemill.llm.common import spare, stored

Source = str | None


def capped_targets(sizes: dict[Source, int], weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> dict[Source, float]:
    """Words wanted from each source.

    The sources, by code point and null last, weigh ``weights`` in turn and divide
    ``share`` of all words.  No target exceeds ``most`` times its source; what is over
    goes to the others by weight.
    """
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, targets, open_ = share * sum(sizes.values()), {}, names
    while open_:
        per_weight = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if per_weight * weight[s] > most * sizes[s]]
        for s in full or open_:
            targets[s] = most * sizes[s] if full else per_weight * weight[s]
        left -= sum(targets[s] for s in full)
        open_ = [s for s in open_ if s not in targets]
    return targets


def route(capacity: dict[tuple, int], quota: dict[Source, int], copies: int) -> dict[tuple, int]:
    """Words to take from each set of sources: the cheapest flow that fills the quotas.

    ``capacity`` has the words of every set.  The k-th copy of a word costs k - 1, and a
    set can give ``copies`` of each.  Successive shortest paths on a graph whose size
    depends on the number of sets, not of documents.
    """
    start, end = "start", "end"
    edges: list[list] = []  # to, room, cost; the one that undoes it follows each
    leaving: dict[object, list[int]] = {start: [], end: []}

    def connect(a, b, room, cost=0):
        for at, to, r, c in ((a, b, room, cost), (b, a, 0, -cost)):
            leaving.setdefault(at, []).append(len(edges))
            edges.append([to, r, c])

    given = {}
    for members, words in capacity.items():
        given[members] = len(edges)
        for k in range(copies):
            connect(start, ("set", members), words, k)
        for s in dict.fromkeys(members):
            connect(("set", members), ("source", s), words * copies)
    for s, words in quota.items():
        connect(("source", s), end, words)
    while True:
        cost, via, queue, queued = {start: 0}, {}, deque([start]), {start}
        while queue:
            at = queue.popleft()
            queued.discard(at)
            for e in leaving[at]:
                to, room, c = edges[e]
                if room and cost[at] + c < cost.get(to, float("inf")):
                    cost[to], via[to] = cost[at] + c, e
                    if to not in queued:
                        queue.append(to)
                        queued.add(to)
        if end not in via:
            return {members: sum(edges[e + 2 * k + 1][1] for k in range(copies)) for members, e in given.items()}
        path, at = [], end
        while at != start:
            path.append(via[at])
            at = edges[via[at] ^ 1][0]
        flow = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= flow
            edges[e ^ 1][1] += flow


def _borders(rows: DataFrame, rest: DataFrame) -> DataFrame:
    """Per ``members``, the hash below which documents add up to ``rest`` words.

    Narrows the border down by the hashes' first 8 and then 16 bits, adding up words at
    each step, so that only the documents of one cell in 65,536 are ever put in order.
    """
    cell = rest.withColumn("before", F.lit(0).cast("long"))
    rows = rows.filter("size > 0")
    for bits in (56, 48, 0):
        keys = ["members"] + (["cell"] if "cell" in cell.columns else [])
        inside = (rows.withColumn("cell", F.shiftright("h", bits + 8 if bits else 48)) if "cell" in keys else rows).join(F.broadcast(cell), keys)  # one row for each set
        sums = inside.groupBy("members", "before", "rest", F.shiftright("h", bits).alias("next")).agg(F.sum("size").alias("words"))
        before = F.coalesce(F.sum("words").over(Window.partitionBy("members").orderBy("next").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.col("before")
        placed = sums.select("members", "rest", "next", "words", before.alias("before"))
        if bits:
            cell = placed.filter("before <= rest and rest < before + words").select("members", "rest", "before", F.col("next").alias("cell"))
    # the document on the border comes in if that brings the sum nearer
    return placed.groupBy("members").agg(F.coalesce(F.max(F.when(F.expr("before + words / 2 <= rest"), F.col("next") + 1)), F.min("next")).alias("border"))


def mix(
    docs: DataFrame,
    sources: Column,
    size: Column,
    id_column: str = "doc_id",
    targets: Callable[[dict[Source, int]], dict[Source, float]] = capped_targets,
    copies: int = 2,
    seed: int = 17,
    column: str = "mixed",
) -> DataFrame:
    """How often the mix takes each document.

    ``sources`` is the array of sources that a document belongs to, ``size`` its words.
    ``targets`` gets the words of every source and says how many are wanted.  All columns
    of ``docs`` stay, and ``column`` (which replaces one of that name) has ``size``,
    ``copies`` (0 to ``copies``), and per source of the document its ``source_size`` and
    ``target``.  The choice depends on identifier, size and ``seed`` only, so reruns
    agree; rows repeated with their identifier are taken or left together.  Documents
    without words are never taken.  What reaches the driver is one row for each set of
    sources that occurs.
    """
    spark = docs.sparkSession
    facts = F.struct(F.to_json(sources).alias("members"), size.cast("long").alias("size"), F.xxhash64(F.lit(seed), F.col(id_column), size.cast("long")).alias("h"))
    rows = stored(docs.select(sources.alias("sources"), facts.alias("f")).select("sources", "f.*"), "sizes")
    sets = rows.groupBy("members").agg(F.first("sources").alias("sources"), F.sum("size").alias("size")).collect()
    capacity = {tuple(r.sources): r.size for r in sets}
    sizes: dict[Source, int] = {}
    for members, words in capacity.items():
        for s in dict.fromkeys(members):
            sizes[s] = sizes.get(s, 0) + words
    wanted = targets(sizes) if sizes else {}
    taken = route(capacity, {s: round(w) for s, w in wanted.items()}, copies)
    plan = [
        (r.members, [sizes[s] for s in r.sources], [float(wanted[s]) for s in r.sources], taken[tuple(r.sources)] // max(r.size, 1), taken[tuple(r.sources)] % max(r.size, 1))
        for r in sets
    ]
    rest = spark.createDataFrame([(p[0], p[4]) for p in plan if p[4]], "members string, rest long")
    border = {b.members: b.border for b in _borders(rows, rest).collect()} if sizes else {}
    # one row for each set, as many as the flow was computed from: small enough to go to the documents
    borders = spark.createDataFrame([(*p[:4], border.get(p[0])) for p in plan], "members string, source_size array<long>, target array<double>, whole long, border long")
    own = spare("_mix_", docs.columns)
    mine = lambda name: F.col(f"{own}{name}")
    sent = F.broadcast(borders.select(*[F.col(c).alias(f"{own}{c}") for c in borders.columns]))
    decided = docs.withColumn(f"{own}facts", facts).join(sent, mine("facts")["members"] == mine("members"))
    more = F.when(mine("facts")["h"] < mine("border"), 1).otherwise(0)
    result = F.struct(
        mine("facts")["size"].alias("size"),
        F.when(mine("facts")["size"] > 0, mine("whole") + more).otherwise(0).cast("long").alias("copies"),
        mine("source_size").alias("source_size"),
        mine("target").alias("target"),
    )
    return decided.select(*[F.col(f"`{c}`") for c in docs.columns if c != column], result.alias(column))
