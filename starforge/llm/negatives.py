"""Hard negatives by exact search in a multiway hyperplane tree.

A node of the tree has a few split points; every vector belongs to the nearest one. For each split
point the node keeps how near and how far the vectors below each sibling are. The scores that are
asked for form a ring around the anchor: nearer means a higher product. A sibling whose distances
from any split point can't meet the ring is left out with all below it. The leaves that remain are
compared with the anchor exactly.

An anchor first searches its own leaf. The scores found there narrow the ring for all other leaves.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.texts import bound_batches, drawn
from starforge.llm.vectors import distances, is_finite, matrix, products, whole_numbers
from starforge.session import ensure_checkpoint_dir

#: Vectors from which split points are chosen, at most; all others are only placed in the tree.
SAMPLE = 8192
#: Children of a node, and rows per leaf that the tree aims at.
BRANCHES = 8
LEAF_ROWS = 4096
#: Rows of a leaf that are searched together; larger leaves are split into such blocks.
BLOCK_ROWS = 8192
#: Scores computed at once.
SCORES = 4_000_000
#: Any score lies between minus this and this.
FAR = 1 << 61


@dataclass
class Node:
    """Split points with their children: numbers of nodes, or of leaves as ``-1 - leaf``."""

    points: np.ndarray
    children: list[int] = field(default_factory=list)
    #: Nearest and farthest vector below each child from each split point, ``[point, child]``.
    near: np.ndarray | None = None
    far: np.ndarray | None = None
    #: Smallest and largest squared length of the vectors below each child.
    short: np.ndarray | None = None
    long: np.ndarray | None = None


class Tree:
    """A tree grown over a sample; ``share`` is the sample's share of all rows."""

    def __init__(self, sample: np.ndarray, share: float):
        self.nodes: list[Node] = []
        self.leaves = 0
        self.root = self._grow(sample, share)

    def _grow(self, rows: np.ndarray, share: float) -> int:
        points = rows[:1]
        if len(rows) > max(share * LEAF_ROWS, 2 * BRANCHES):
            gap = distances(rows, points)[:, 0]
            while len(points) < BRANCHES and gap.max() > 0:  # each new point is the farthest one
                points = np.concatenate((points, rows[gap.argmax()][None]))
                gap = np.minimum(gap, distances(rows, points[-1:])[:, 0])
        if len(points) < 2:
            self.leaves += 1
            return -self.leaves
        number = len(self.nodes)
        self.nodes.append(node := Node(points))
        nearest = distances(rows, points).argmin(axis=1)
        node.children = [self._grow(rows[nearest == k], share) for k in range(len(points))]
        return number

    def place(self, rows: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Leaf of every row, and what the nodes on the way see of the rows: node, child, distances
        to the split points, squared lengths."""
        leaf = np.zeros(len(rows), np.int32)
        seen = []
        length = np.einsum("ij,ij->i", rows, rows, dtype=np.int64)
        waiting = [(self.root, np.arange(len(rows)))]
        while waiting:
            number, own = waiting.pop()
            if number < 0:
                leaf[own] = -1 - number
            elif len(own):
                node = self.nodes[number]
                reach = distances(rows[own], node.points)
                nearest = reach.argmin(axis=1)
                for k, child in enumerate(node.children):
                    if (mine := nearest == k).any():
                        seen.append((number, k, reach[mine], length[own[mine]]))
                        waiting.append((child, own[mine]))
        return leaf, seen

    def keep_ranges(self, ranges: dict[tuple[int, int], tuple]) -> None:
        """Set the ranges per node and child: nearest, farthest, shortest, longest."""
        for number, node in enumerate(self.nodes):
            size = len(node.points)
            nothing = [np.inf] * size, [-np.inf] * size, np.inf, -np.inf
            near, far, short, long = zip(*[ranges.get((number, k), nothing) for k in range(size)], strict=True)
            node.near, node.far = np.array(near).T, np.array(far).T
            node.short, node.long = np.array(short), np.array(long)

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of anchor and leaf for which the leaf may hold scores from ``low`` to ``high``."""
        found = []
        length = np.einsum("ij,ij->i", anchors, anchors, dtype=np.int64).astype(np.float64)
        waiting = [(self.root, np.arange(len(anchors)))]
        while waiting:
            number, own = waiting.pop()
            if number < 0:
                found.append((own, np.full(len(own), -1 - number)))
                continue
            if not len(own):
                continue
            node = self.nodes[number]
            reach = distances(anchors[own], node.points)[:, :, None]
            # Squared distance of a vector: both squared lengths less twice the score.
            inner = np.sqrt(np.maximum(length[own, None] + node.short - 2.0 * high[own, None], 0))[:, None]
            outer = np.sqrt(np.maximum(length[own, None] + node.long - 2.0 * low[own, None], 0))[:, None]
            slack = 1e-9 * (reach + outer + 1)
            least = np.maximum(reach - outer, inner - reach) - slack
            meets = ((node.far >= least) & (node.near <= reach + outer + slack)).all(axis=1)
            waiting += [(child, own[meets[:, k]]) for k, child in enumerate(node.children)]
        return tuple(np.concatenate([pair[k] for pair in found]) for k in (0, 1))


def _best(rows: dict[str, np.ndarray], asked: pa.RecordBatch, width: int, same: bool,
          count: int) -> Iterator[pa.RecordBatch]:
    """The first ``count`` rows of a block for each range of scores of each anchor."""
    step = max(1, SCORES // len(rows["id"]))
    for start in range(0, len(asked), step):
        part = asked.slice(start, step)
        anchor, label = np.asarray(part.column("id")), np.asarray(part.column("label"))
        scores = products(matrix(part.column("vector"), width), rows["vector"])
        fits = (label[:, None] == rows["label"]) == same
        fits &= anchor[:, None] != rows["id"]
        low, high = part.column("low"), part.column("high")
        sizes = np.diff(np.asarray(low.offsets))
        starts = np.cumsum(sizes) - sizes
        low, high = np.asarray(low.flatten()), np.asarray(high.flatten())
        for place in range(int(sizes.max(initial=0))):
            some = np.flatnonzero(sizes > place)
            bounds = starts[some] + place
            inside = (fits[some] & (scores[some] >= low[bounds][:, None])
                      & (scores[some] <= high[bounds][:, None]))
            line, column = np.nonzero(inside)
            score = scores[some[line], column]
            order = np.lexsort((column, -score, line))  # the rows are in the order of their ids
            line, column, score = line[order], column[order], score[order]
            first = np.searchsorted(line, line)
            top = np.flatnonzero(np.arange(len(line)) - first < count)
            if len(top):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[some[line[top]]]), pa.array(np.full(len(top), place, np.int32)),
                     pa.array(rows["id"][column[top]]), pa.array(score[top])],
                    ["id", "place", "other", "score"])


def _search_blocks(width: int, same: bool, count: int):
    """Reads each block's rows, then its anchors as they come, which may be many."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, rows = None, [], None
        for batch in batches:
            block, side = np.asarray(batch.column("block")), np.asarray(batch.column("side"))
            turn = np.flatnonzero((np.diff(block) != 0) | (np.diff(side) != 0)) + 1
            for start, end in zip([0, *turn], [*turn, len(batch)], strict=True):
                if start == end:
                    continue
                part = batch.slice(start, end - start)
                if block[start] != current:
                    current, held, rows = block[start], [], None
                if side[start] == 0:
                    held.append(part)
                elif held:
                    if rows is None:
                        table = pa.Table.from_batches(held)
                        order = np.argsort(np.asarray(table["id"]), kind="stable")
                        rows = {name: np.asarray(table[name])[order] for name in ("id", "label")}
                        rows["vector"] = matrix(table["vector"], width)[order]
                    yield from _best(rows, part, width, same, count)
    return search


class Index:
    """All rows of one vector length, stored with their leaves."""

    def __init__(self, rows: DataFrame, width: int):
        self.spark: SparkSession = rows.sparkSession
        self.width = width
        share = SAMPLE / max(1, rows.count())
        sample = rows.where(drawn(share, "id")).select("vector").limit(2 * SAMPLE).collect()
        some = np.frombuffer(b"".join(row[0] for row in sample), "<i4").reshape(len(sample), width)
        tree = Tree(np.unique(some, axis=0) if len(some) else np.zeros((1, width), np.int32), min(1.0, share))

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                leaf, _ = tree.place(matrix(batch.column("vector"), width))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)],
                                                 ["id", "label", "anchor", "vector", "leaf"])

        self.rows = rows.mapInArrow(
            place, "id long, label long, anchor boolean, vector binary, leaf int").checkpoint()

        def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total: dict[tuple[int, int], tuple] = {}
            for batch in batches:
                for number, child, reach, length in tree.place(matrix(batch.column("vector"), width))[1]:
                    new = reach.min(axis=0), reach.max(axis=0), length.min(), length.max()
                    old = total.get((number, child), new)
                    total[number, child] = tuple(
                        pick(x, y) for pick, x, y in zip((np.minimum, np.maximum) * 2, old, new, strict=True))
            found = [(number, child, point, near, far, float(short), float(long))
                     for (number, child), (nears, fars, short, long) in total.items()
                     for point, (near, far) in enumerate(zip(nears.tolist(), fars.tolist(), strict=True))]
            names = ["node", "child", "point", "near", "far", "short", "long"]
            yield pa.RecordBatch.from_pydict(
                {name: pa.array([row[k] for row in found], pa.int64() if k < 3 else pa.float64())
                 for k, name in enumerate(names)})

        # One row for each split point and child: bounded by the tree, not by the rows.
        whole = (self.rows.mapInArrow(ranges, "node long, child long, point long, near double, far double, "
                                              "short double, long double")
                 .groupBy("node", "child", "point").agg(F.min("near"), F.max("far"), F.min("short"), F.max("long"))
                 .orderBy("node", "child", "point").collect())
        merged: dict[tuple[int, int], tuple] = {}
        for number, child, _, near, far, short, long in whole:
            known = merged.setdefault((number, child), ([], [], short, long))
            known[0].append(near)
            known[1].append(far)
        tree.keep_ranges(merged)
        sizes = {row["leaf"]: row["count"] for row in self.rows.groupBy("leaf").count().collect()}
        self.parts = np.array([-(-sizes.get(k, 1) // BLOCK_ROWS) for k in range(tree.leaves)])
        self.tree = tree

    def search(self, anchors: DataFrame, same: bool, count: int) -> DataFrame:
        """The first ``count`` rows for each range of scores, as (id, place, other, score).

        ``anchors`` has id, label, vector, leaf and the arrays ``low`` and ``high``; ``same`` says whether
        the rows found have the anchor's label or another one.
        """
        own = self._visit(anchors, same, count, True).checkpoint()
        kth = (own.groupBy("id", "place").agg(F.count("*").alias("found"), F.min("score").alias("least"))
               .where(F.col("found") >= count).groupBy("id")
               .agg(F.map_from_entries(F.collect_list(F.struct("place", "least"))).alias("least")))
        narrowed = anchors.join(kth, "id", "left").withColumn("low", F.transform(
            "low", lambda low, k: F.greatest(low, F.try_element_at("least", k)))).drop("least")
        found = own.unionByName(self._visit(narrowed, same, count, False))
        order = Window.partitionBy("id", "place").orderBy(F.desc("score"), "other")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    def _visit(self, anchors: DataFrame, same: bool, count: int, home: bool) -> DataFrame:
        """Search each anchor's own leaf, or all others that its ranges of scores can reach."""
        tree, width, parts = self.tree, self.width, self.parts
        first = np.cumsum(parts) - parts

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch = batch.filter(pa.compute.greater(pa.compute.list_value_length(batch.column("low")), 0))
                if not len(batch):
                    continue
                leaf = np.asarray(batch.column("leaf"))
                line = np.arange(len(batch))
                if not home:
                    ends = np.asarray(batch.column("low").offsets)[:-1]
                    ends = ends - ends[0]
                    low = np.minimum.reduceat(np.asarray(batch.column("low").flatten()), ends)
                    high = np.maximum.reduceat(np.asarray(batch.column("high").flatten()), ends)
                    line, reached = tree.reached(matrix(batch.column("vector"), width), low, high)
                    line, leaf = line[reached != leaf[line]], reached[reached != leaf[line]]
                size = parts[leaf]
                block = np.repeat(first[leaf] - np.cumsum(size) + size, size) + np.arange(size.sum())
                sent = batch.take(pa.array(np.repeat(line, size)))
                yield pa.RecordBatch.from_arrays(
                    [*[sent.column(name) for name in ("id", "label", "vector", "low", "high")],
                     pa.array(block, pa.int64()), pa.array(np.ones(len(block), np.int32))],
                    ["id", "label", "vector", "low", "high", "block", "side"])

        schema = "id long, label long, vector binary, low array<long>, high array<long>, block long, side int"
        asked = anchors.select("id", "label", "vector", "leaf", "low", "high").mapInArrow(send, schema)
        blocks = F.array(*[F.struct(F.lit(int(a)).alias("first"), F.lit(int(b)).alias("parts"))
                           for a, b in zip(first, parts, strict=True)])[F.col("leaf")]
        none = F.lit(None).cast("array<long>")
        rows = self.rows.select(
            "id", "label", "vector", none.alias("low"), none.alias("high"),
            (blocks["first"] + F.pmod(F.xxhash64("id"), blocks["parts"])).cast("long").alias("block"),
            F.lit(0).alias("side"))
        return (rows.unionByName(asked).repartition("block").sortWithinPartitions("block", "side")
                .mapInArrow(_search_blocks(width, same, count), "id long, place int, other long, score long"))


def hard_negatives(vectors: DataFrame, anchors: str, id_column: str = "vec_id",
                   vector_column: str = "embedding", label_column: str = "label", positives: int = 5,
                   negatives: int = 10, least_percent: int = 30, most_percent: int = 90,
                   scale: int = 256) -> DataFrame:
    """Rows of other labels that score nearly as high with an anchor as a row of its own label does.

    ``anchors`` is an SQL condition that picks the anchors. A component x counts as floor(scale * x); a
    score is the inner product with the anchor, higher ones first, then smaller ids. An anchor's positives
    are the first ``positives`` other rows of its label. For each of them, the first ``negatives`` rows of
    other labels with ``least_percent`` to ``most_percent`` of the positive's score are returned (none
    if that score is negative): ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``.

    Rows without id, label or vector, or with a null, NaN or infinite component, take no part. Ids and
    labels are whole numbers. Of rows that repeat an id, the one with the least label and vector counts.
    Only vectors of the anchor's length are compared with it. An empty table gives no rows. Other columns
    may serve in ``anchors`` and are ignored otherwise.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    ensure_checkpoint_dir(spark)
    rows = vectors.select(
        F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
        F.coalesce(F.expr(anchors), F.lit(False)).alias("anchor"),
        F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("vector")))
    rows = (rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
            .select("id", "row.label", "row.anchor", "row.vector").checkpoint())
    result = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                       "positive_score long, negative_score long")
    for width in [row[0] for row in rows.select(F.size("vector")).distinct().collect()]:
        index = Index(whole_numbers(rows.where(F.size("vector") == width), scale, width), width)
        asked = index.rows.where("anchor").drop("anchor")
        everything = asked.withColumns({"low": F.array(F.lit(-FAR)), "high": F.array(F.lit(FAR))})
        best = index.search(everything, True, positives)
        nearest = best.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "other", "score"))).alias("best"))
        ranges = asked.join(nearest, "id").withColumns({
            # The least and the greatest whole score within the percentages.
            "low": F.expr(f"transform(best, x -> ({least_percent} * x.score"
                          f" + pmod(-{least_percent} * x.score, 100)) div 100)"),
            "high": F.expr(f"transform(best, x -> ({most_percent} * x.score"
                           f" - pmod({most_percent} * x.score, 100)) div 100)")}).checkpoint()
        found = index.search(ranges.drop("best"), False, negatives)
        chosen = F.col("best")[F.col("place")]
        result = result.unionByName(found.join(ranges.select("id", "best"), "id").select(
            F.col("id").alias("anchor_id"), chosen["other"].alias("positive_id"), "rank",
            F.col("other").alias("negative_id"), chosen["score"].alias("positive_score"),
            F.col("score").alias("negative_score")))
    return result
