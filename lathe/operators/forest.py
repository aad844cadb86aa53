"""Random forests of any depth whose trees stay a table.

A tree's first levels are grown together: every task counts its rows in
histograms, and the sums give the best split of each node.  As soon as a node
has few rows, these go to one task, which grows the rest of the tree below it.
No tree, and no tree's rows, pass through the driver or a single task whole.

Splits are looked for at up to ``maxBins - 1`` values of a feature, so rows that
fall between the same values in all features can't be told apart.  They are a
*cell*, and each cell is counted and predicted once.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lathe.workspace import cut_lineage, release, shared_root

# Rows that one task may grow a subtree from, for a label with one sum per node.
LOCAL_ROWS = 1 << 18
UNLIMITED = 1 << 30
_CHUNK = 1 << 18
# Nodes whose splits are looked for at once, so that their histograms stay small.
_BLOCK = 1 << 11
# Bins of cells that are looked up at once.
_PAIRS = 1 << 18
_TASKS = 96
# Chances of drawing a row 0, 1, 2, ... times, added up: a Poisson distribution with mean 1.
_DRAWS = (np.cumsum([np.exp(-1) / np.prod(np.arange(1.0, k + 1)) for k in range(12)]) * 2.0**63).astype(np.uint64)
_NODES = "tree int, node int, depth int, feature binary, cut binary, child binary, value binary"


def _mix(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def _times_drawn(rows: np.ndarray, tree: int, seed: int) -> np.ndarray:
    """How often a tree draws each row; it depends on the row's hash only."""
    start = _mix(np.array([seed * 1_000_003 + tree + 1], np.uint64))
    return np.searchsorted(_DRAWS, _mix(rows ^ start) >> np.uint64(1), side="right").astype(np.float64)


def _bytes(column: pa.Array, dtype: type) -> np.ndarray:
    """The numbers packed in a binary column, one value after the other."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


@dataclass
class Tree:
    """Nodes in arrays: a row goes to ``child``, or the one after it if its bin is above ``cut``; ``child`` 0 is a leaf."""

    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray

    def descend(self, bins: np.ndarray, steps: int, start: np.ndarray | None = None) -> np.ndarray:
        """The node that each row of ``bins`` reaches within ``steps`` from the root or from ``start``."""
        at = np.zeros(len(bins), np.int64) if start is None else start.copy()
        moving = np.arange(len(bins))
        while steps > 0 and len(moving):
            moving = moving[self.child[at[moving]] > 0]
            node = at[moving]
            at[moving] = self.child[node] + (bins[moving, self.feature[node]] > self.cut[node])
            steps -= 1
        return at


def best_splits(
    histogram: Callable[[np.ndarray], np.ndarray], widths: list[int], allowed: np.ndarray, at_once: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Each node's ``feature`` and ``cut`` with the largest gain; the feature is -1 if no split gains anything.

    ``histogram`` gives the weights and label sums by node, feature and bin for up to
    ``at_once`` features with equally many bins.  The gain is the fall in squared error,
    which for class shares is that in Gini impurity.
    """
    nodes = np.arange(len(allowed))
    best, feature, cut = np.zeros(len(nodes)), np.full(len(nodes), -1), np.zeros(len(nodes), np.int64)
    for width in sorted({w for w in widths if w > 1}):
        same = np.flatnonzero((np.array(widths) == width) & allowed.any(axis=0))
        for numbers in (same[i : i + at_once] for i in range(0, len(same), at_once)):
            sums = histogram(numbers)
            for b in range(1, width):
                sums[..., b] += sums[..., b - 1]
            total, left = sums[..., -1:], sums[..., :-1]
            right = total - left
            with np.errstate(divide="ignore", invalid="ignore"):
                parts = _squares(left[1:]) / left[0] + _squares(right[1:]) / right[0]
            parts[(left[0] <= 0) | (right[0] <= 0)] = 0
            at = parts.argmax(axis=2)
            most = np.take_along_axis(parts, at[:, :, None], 2)[:, :, 0]
            with np.errstate(divide="ignore", invalid="ignore"):
                gain = most - (_squares(total[1:]) / total[0])[:, :, 0]
            gain[~(allowed[:, numbers] & (gain > 1e-13 * most))] = 0
            first = gain.argmax(axis=1)
            gain, number = gain[nodes, first], numbers[first]
            better = (gain > best) | ((gain == best) & (number < feature))
            best[better], feature[better], cut[better] = gain[better], number[better], at[nodes, first][better]
    return feature, cut


def _squares(sums: np.ndarray) -> np.ndarray:
    total = sums[0] * sums[0]
    for more in sums[1:]:
        total += more * more
    return total


def _allowed(rng: np.random.Generator, nodes: int, features: int, tried: int) -> np.ndarray:
    """``tried`` features drawn at random for each node."""
    if tried >= features:
        return np.ones((nodes, features), bool)
    return rng.random((nodes, features)).argsort(axis=1).argsort(axis=1) < tried


def grow(
    bins: np.ndarray, sums: np.ndarray, widths: list[int], tried: int, rng: np.random.Generator, depth: int = UNLIMITED
) -> tuple[Tree, np.ndarray]:
    """A whole tree, and each node's mean label, from cells with their weight and label sums."""
    node = np.zeros(len(bins), np.int64)
    levels, nodes, begin = [], 1, 0
    while nodes:
        totals = np.stack([np.bincount(node, s, nodes) for s in sums])
        feature, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
        # A single cell can't be split, so only the others stay, in order of their nodes.
        cells = np.bincount(node, minlength=nodes)
        several = np.flatnonzero(cells > 1) if depth > 0 else np.empty(0, np.int64)
        order = np.argsort(node, kind="stable")
        order = order[cells[node[order]] > 1]
        node, bins, sums = node[order], bins[order], sums[:, order]
        ends = np.cumsum(cells[several])
        for first in range(0, len(several), _BLOCK):
            block = several[first : first + _BLOCK]
            span = slice(ends[first] - cells[several[first]], ends[first + len(block) - 1])
            place = np.repeat(np.arange(len(block)), cells[block])

            def histogram(numbers: np.ndarray) -> np.ndarray:
                width, count = widths[numbers[0]], len(numbers)
                # Neighbours in ``key`` are a cell's features, whose sums lie apart and can be added to faster.
                key = bins[span, numbers]
                key = (key + (place[:, None] * count + np.arange(count)) * width).ravel()
                shape = len(block), count, width
                own = (s[span] if count == 1 else np.repeat(s[span], count) for s in sums)
                return np.stack([np.bincount(key, s, np.prod(shape)).reshape(shape) for s in own])

            at_once = max(1, _PAIRS // len(place))
            allowed = _allowed(rng, len(block), len(widths), tried)
            feature[block], cut[block] = best_splits(histogram, widths, allowed, at_once)
        split = feature >= 0
        rank = np.cumsum(split) - 1
        begin += nodes
        levels.append((feature, cut, np.where(split, begin + 2 * rank, 0), (totals[1:] / totals[0]).T))
        if not split[node].all():
            stay = split[node]
            node, bins, sums = node[stay], bins[stay], sums[:, stay]
        node = 2 * rank[node] + (bins[np.arange(len(node)), feature[node]] > cut[node])
        nodes, depth = 2 * int(split.sum()), depth - 1
    feature, cut, child, value = (np.concatenate(part) for part in zip(*levels))
    return Tree(feature, cut, child), value


@dataclass
class _Plan:
    """What tasks need to grow or to follow trees: the bins and every tree's first levels."""

    widths: list[int]
    trees: list[Tree]
    depths: list[np.ndarray]


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= _CHUNK:
            yield pa.Table.from_batches(held).combine_chunks()
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held).combine_chunks()


class _ForestParams(Params):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "splits between root and leaf at most", typeConverter=TypeConverters.toInt)
    numClasses = Param(Params._dummy(), "numClasses", "classes of the label, 0 for a number", typeConverter=TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "feature vector", typeConverter=TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "column added", typeConverter=TypeConverters.toString)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(
            numTrees=100, maxDepth=UNLIMITED, numClasses=0, featuresCol="features", predictionCol="prediction"
        )


def _coder(cuts: list[list[float]]) -> Callable:
    """A column function from an array of features to the bytes of their bins."""

    @F.arrow_udf("binary")
    def code(features: pa.Array) -> pa.Array:
        values = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), len(cuts))
        bins = np.stack([np.searchsorted(c, values[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
        offsets = np.arange(len(bins) + 1, dtype=np.int32) * len(cuts)
        return pa.Array.from_buffers(pa.binary(), len(bins), [None, pa.py_buffer(offsets), pa.py_buffer(bins.tobytes())])

    return code


class DeepForest(Estimator, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits a random forest on ``labelCol``, which holds class numbers from 0 if ``classification`` is set.

    Each tree draws rows with replacement by a hash of all their columns, so a fit is
    repeatable for any partitioning; rows need a key to be drawn on their own.  Each
    split of a classifier tries the square root of the number of features.
    """

    labelCol = Param(Params._dummy(), "labelCol", "label column", typeConverter=TypeConverters.toString)
    classification = Param(Params._dummy(), "classification", "whether labels are classes", typeConverter=TypeConverters.toBoolean)
    seed = Param(Params._dummy(), "seed", "seed of all draws", typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins of a feature at most, up to 256", typeConverter=TypeConverters.toInt)
    localRows = Param(Params._dummy(), "localRows", "rows a task grows a subtree from", typeConverter=TypeConverters.toInt)

    @keyword_only
    def __init__(
        self,
        *,
        numTrees: int = 100,
        maxDepth: int = UNLIMITED,
        classification: bool = False,
        seed: int = 42,
        maxBins: int = 32,
        localRows: int = LOCAL_ROWS,
        labelCol: str = "label",
    ) -> None:
        super().__init__()
        self._setDefault(classification=False, seed=42, maxBins=32, localRows=LOCAL_ROWS, labelCol="label")
        self._set(**self._input_kwargs)

    def _cuts(self, features: DataFrame) -> list[list[float]]:
        """The values at which each feature may be split: all of them if there are few, else quantiles."""
        most = self.getOrDefault(self.maxBins)
        values = features.select(F.posexplode("features").alias("feature", "value"))
        shares = [i / (8 * most) for i in range(1, 8 * most)]
        found = values.groupBy("feature").agg(
            F.approx_count_distinct("value").alias("n"), F.percentile_approx("value", shares, 10_000).alias("cuts")
        )
        found = {r["feature"]: r for r in found.collect()}
        few = [i for i, r in found.items() if r["n"] <= 2 * most]
        exact = values.where(F.col("feature").isin(few)).groupBy("feature").agg(F.collect_set("value").alias("all"))
        exact = {r["feature"]: sorted(r["all"]) for r in exact.collect()} if few else {}

        def chosen(cuts: list[float]) -> list[float]:
            # Evenly spaced among distinct quantiles, so frequent values leave cuts for the others.
            cuts = sorted(set(cuts))
            return [cuts[i] for i in np.unique(np.linspace(0, len(cuts) - 1, most - 1).round().astype(int))]

        return [
            exact[i][:-1] if len(exact.get(i, [])) in range(1, most + 1) else chosen(found[i]["cuts"])
            for i in range(len(found))
        ]

    def _fit(self, dataset: DataFrame) -> DeepForestModel:
        spark = dataset.sparkSession
        features, label = self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol)
        own = [c for c in dataset.columns if c != features]
        rows = dataset.select(
            F.xxhash64(*own, vector_to_array(features)).alias("row"),
            F.col(label).cast("double").alias("label"),
            vector_to_array(features).alias("features"),
        )
        cuts = self._cuts(rows)
        if not cuts:
            raise ValueError("a forest can't be fitted without rows")
        coded = cut_lineage(rows.select("row", "label", _coder(cuts)("features").alias("bins")))
        classes = int(coded.agg(F.max("label")).first()[0]) + 1 if self.getOrDefault(self.classification) else 0

        count, depth = self.getOrDefault(self.numTrees), self.getOrDefault(self.maxDepth)
        widths = [len(c) + 1 for c in cuts]
        tried = int(np.ceil(np.sqrt(len(cuts)))) if classes else len(cuts)
        local = max(1, 2 * self.getOrDefault(self.localRows) // (1 + max(classes, 1)))
        folder = f"{shared_root(spark)}/lathe/forests/{uuid.uuid4().hex}"
        plan, inner = self._first_levels(coded, widths, count, classes, tried, local, depth)
        self._subtrees(coded, plan, classes, tried, depth).write.parquet(f"{folder}/nodes")
        if inner:
            spark.createDataFrame(inner, _NODES).write.mode("append").parquet(f"{folder}/nodes")
        tops = [(i, t.feature.tolist(), t.cut.tolist(), t.child.tolist(), d.tolist())
                for i, (t, d) in enumerate(zip(plan.trees, plan.depths))]
        spark.createDataFrame([(json.dumps({"cuts": cuts, "trees": tops}),)], "value string").write.text(f"{folder}/top")
        release(coded)
        return self._copyValues(DeepForestModel(), {self.numClasses: classes})._set(forest=folder)

    def _drawn(self, classes: int) -> Callable[[pa.Table, int, int], Iterator[tuple[int, np.ndarray, np.ndarray]]]:
        """A function that gives each tree's drawn cells with their weight and label sums."""
        seed = self.getOrDefault(self.seed)

        def drawn(rows: pa.Table, width: int, trees: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
            hashes = rows["row"].to_numpy().view(np.uint64)
            label = rows["label"].to_numpy()
            bins, cell = _cells(_bytes(rows["bins"], np.uint8).reshape(-1, width))
            for tree in range(trees):
                times = _times_drawn(hashes, tree, seed)
                sums = [np.bincount(cell, times, len(bins))]
                if classes:
                    key = cell * classes + label.astype(np.int64)
                    sums += list(np.bincount(key, times, len(bins) * classes).reshape(-1, classes).T)
                else:
                    sums.append(np.bincount(cell, times * label, len(bins)))
                some = sums[0] > 0
                yield tree, bins[some], np.stack(sums)[:, some]

        return drawn

    def _first_levels(
        self, coded: DataFrame, widths: list[int], count: int, classes: int, tried: int, local: int, depth: int
    ) -> tuple[_Plan, list[tuple]]:
        """Split every node with more than ``local`` rows, a level at a time for all trees."""
        spark, drawn, seed = coded.sparkSession, self._drawn(classes), self.getOrDefault(self.seed)
        n_sums, offsets = 1 + max(classes, 1), np.cumsum([0, *widths])
        grown = [([-1], [0], [0], [0]) for _ in range(count)]  # feature, cut, child and depth of each tree's nodes
        inner: list[tuple] = []
        open_nodes = [(tree, 0) for tree in range(count)] if coded.count() > local else []
        while open_nodes:
            number = {key: i for i, key in enumerate(open_nodes)}
            trees = [Tree(*(np.array(part) for part in nodes[:3])) for nodes in grown]
            shared = spark.sparkContext.broadcast((trees, number))

            def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
                trees, number = shared.value
                held = np.zeros((n_sums, len(number) * offsets[-1]))
                for rows in _chunks(batches):
                    for tree, bins, sums in drawn(rows, len(widths), len(trees)):
                        places = np.array([number.get((tree, i), -1) for i in range(len(trees[tree].child))])
                        if places.max() < 0:
                            continue
                        place = places[trees[tree].descend(bins, UNLIMITED)]
                        among = place >= 0
                        first, size = places[places >= 0].min(), places.max() + 1
                        span = slice(first * offsets[-1], size * offsets[-1])
                        start = (place[among] - first) * offsets[-1]
                        for feature, offset in enumerate(offsets[:-1]):
                            key = start + offset + bins[among, feature]
                            for into, values in zip(held, sums):
                                into[span] += np.bincount(key, values[among], span.stop - span.start)
                held = held.reshape(n_sums, len(number), -1).transpose(1, 0, 2)
                some = np.flatnonzero(held.any(axis=(1, 2)))
                yield pa.RecordBatch.from_pydict(
                    {"place": pa.array(some, pa.int32()), "sums": pa.array([held[i].tobytes() for i in some], pa.binary())}
                )

            keys = np.array(open_nodes)

            def choose(table: pa.Table) -> pa.Table:
                place = table["place"][0].as_py()
                sums = _bytes(table["sums"], np.float64).reshape(-1, n_sums, offsets[-1]).sum(axis=0)
                rng = np.random.default_rng([seed, *keys[place].tolist()])

                def histogram(numbers: np.ndarray) -> np.ndarray:
                    (f,) = numbers
                    return sums[:, None, None, offsets[f] : offsets[f + 1]].copy()

                feature, cut = best_splits(histogram, widths, _allowed(rng, 1, len(widths), tried))
                own = sums[:, offsets[feature[0]] : offsets[feature[0] + 1]] if feature[0] >= 0 else sums[:, : widths[0]]
                total = own.sum(axis=1)
                left = own[0, : cut[0] + 1].sum()
                return pa.table(
                    {
                        "place": pa.array([place], pa.int32()),
                        "feature": pa.array(feature, pa.int32()),
                        "cut": pa.array(cut, pa.int32()),
                        "left": [left],
                        "right": [total[0] - left],
                        "value": [(total[1:] / total[0]).tobytes()],
                    }
                )

            counted = coded.mapInArrow(count_bins, "place int, sums binary").groupBy("place")
            schema = "place int, feature int, cut int, left double, right double, value binary"
            opened, open_nodes = open_nodes, []
            for r in sorted(counted.applyInArrow(choose, schema).collect()):
                if r["feature"] < 0:
                    continue
                tree, node = opened[r["place"]]
                feature, cut, child, depths = grown[tree]
                feature[node], cut[node], child[node] = r["feature"], r["cut"], len(child)
                inner.append((tree, node, depths[node], *(np.zeros(1, t).tobytes() for t in _TYPES), bytes(r["value"])))
                for rows in (r["left"], r["right"]):
                    if rows > local and depths[node] + 1 < depth:
                        open_nodes.append((tree, len(child)))
                    for part, value in zip(grown[tree], (-1, 0, 0, depths[node] + 1)):
                        part.append(value)
            open_nodes.sort()
            shared.destroy()
        trees = [Tree(*(np.array(part) for part in nodes[:3])) for nodes in grown]
        return _Plan(widths, trees, [np.array(nodes[3]) for nodes in grown]), inner

    def _subtrees(self, coded: DataFrame, plan: _Plan, classes: int, tried: int, depth: int) -> DataFrame:
        """Deal the rows to the nodes where the first levels end, and grow the rest there."""
        drawn, seed, n_sums = self._drawn(classes), self.getOrDefault(self.seed), 1 + max(classes, 1)
        shared = coded.sparkSession.sparkContext.broadcast(plan)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            plan = shared.value
            for rows in _chunks(batches):
                for tree, bins, sums in drawn(rows, len(plan.widths), len(plan.trees)):
                    yield _dealt(tree, plan.trees[tree].descend(bins, UNLIMITED), bins, sums.T)

        def finish(table: pa.Table) -> pa.Table:
            plan = shared.value
            tree, node = table["tree"][0].as_py(), table["node"][0].as_py()
            bins, cell = _cells(_bytes(table["bins"], np.uint8).reshape(-1, len(plan.widths)))
            sums = _bytes(table["data"], np.float64).reshape(-1, n_sums)
            sums = np.stack([np.bincount(cell, s, len(bins)) for s in sums.T])
            at = int(plan.depths[tree][node])
            made, value = grow(bins, sums, plan.widths, tried, np.random.default_rng([seed, tree, node, 1]), depth - at)
            packed = [a.astype(t).tobytes() for a, t in zip((made.feature, made.cut, made.child), _TYPES)]
            names = ("feature", "cut", "child", "value")
            return pa.table(
                {"tree": pa.array([tree], pa.int32()), "node": pa.array([node], pa.int32()), "depth": pa.array([at], pa.int32())}
                | {name: [part] for name, part in zip(names, [*packed, value.tobytes()])}
            )

        dealt = coded.mapInArrow(deal, "tree int, node int, bins binary, data binary")
        return dealt.repartition(min(_TASKS, len(plan.trees)), "tree", "node").groupBy("tree", "node").applyInArrow(finish, _NODES)


_TYPES = (np.int16, np.uint8, np.int32)


def _cells(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``bins``, and which of them each row is."""
    _, first, cell = np.unique(_cell_keys(bins), return_index=True, return_inverse=True)
    return bins[first], cell


def _cell_keys(bins: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each row of ``bins``."""
    keys = np.zeros(len(bins), np.uint64)
    for column in bins.T:
        keys = _mix(keys * np.uint64(31) + column + np.uint64(0x9E3779B97F4A7C15))
    return keys


def _dealt(tree: int, node: np.ndarray, bins: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
    """One row for each node reached, with the bins and data of all that reached it."""
    order = np.argsort(node, kind="stable")
    nodes, first = np.unique(node[order], return_index=True)
    parts = np.split(order, first[1:])
    return pa.RecordBatch.from_pydict(
        {
            "tree": pa.array(np.full(len(nodes), tree), pa.int32()),
            "node": pa.array(nodes, pa.int32()),
            "bins": pa.array([bins[p].tobytes() for p in parts], pa.binary()),
            "data": pa.array([data[p].tobytes() for p in parts], pa.binary()),
        }
    )


class DeepForestModel(Model, _ForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted forest; fewer ``numTrees`` or a smaller ``maxDepth`` give the smaller forest within it.

    That equals a separate fit, as trees grow independently and downwards.  Saving keeps
    where the table of nodes is, so all models cut from one fit share it.
    """

    forest = Param(Params._dummy(), "forest", "folder with the nodes", typeConverter=TypeConverters.toString)

    @property
    def getNumTrees(self) -> int:
        return self.getOrDefault(self.numTrees)

    def setPredictionCol(self, value: str) -> DeepForestModel:
        return self._set(predictionCol=value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        prediction = self.getOrDefault(self.predictionCol)
        scored = self._voted(dataset, [(self.getNumTrees, self.getOrDefault(self.maxDepth))])
        if self.getOrDefault(self.numClasses):
            scored = scored.withColumn("probability", array_to_vector(F.col("_votes")[0]))
        return scored.withColumn(prediction, self._decided(F.col("_votes")[0])).drop("_votes")

    def predict_sizes(self, dataset: DataFrame, sizes: Sequence[tuple[int, int]]) -> DataFrame:
        """``dataset`` with an array of the predictions that each forest within this one makes.

        ``sizes`` are numbers of trees and depths.  All are predicted in one pass over the trees.
        """
        scored = self._voted(dataset, sizes)
        return scored.withColumn(self.getOrDefault(self.predictionCol), F.transform("_votes", self._decided)).drop("_votes")

    def _decided(self, shares: Column) -> Column:
        if self.getOrDefault(self.numClasses):
            return (F.array_position(shares, F.array_max(shares)) - 1).cast("double")
        return shares[0]

    def _voted(self, dataset: DataFrame, sizes: Sequence[tuple[int, int]]) -> DataFrame:
        """Add ``_votes``: for each size, the trees' mean value, or their mean share of each class."""
        spark = SparkSession.active()
        folder, count = self.getOrDefault(self.forest), max(trees for trees, _ in sizes)
        top = json.loads(spark.read.text(f"{folder}/top").first()[0])
        trees = [Tree(*(np.array(part) for part in parts[1:4])) for parts in top["trees"][:count]]
        width, n_values = len(top["cuts"]), max(self.getOrDefault(self.numClasses), 1)
        # Depths that end within the first levels are looked up there one by one, all others together.
        first_levels = max(max(parts[4]) for parts in top["trees"])
        depths = sorted({depth for _, depth in sizes})
        ways = [[d] for d in depths if d < first_levels] + [[d for d in depths if d >= first_levels]]
        ways = [way for way in ways if way]
        shared = spark.sparkContext.broadcast(trees)

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows in _chunks(batches):
                bins = _bytes(rows["_bins"], np.uint8).reshape(-1, width)
                keys = _cell_keys(bins)
                for number, tree in enumerate(shared.value):
                    for i, way in enumerate(ways):
                        dealt = _dealt(number, tree.descend(bins, way[-1]), bins, keys)
                        yield dealt.append_column("way", pa.array(np.full(dealt.num_rows, i), pa.int32()))

        def follow(cells: pa.Table, nodes: pa.Table) -> pa.Table:
            if not cells.num_rows:
                return pa.table({"tree": pa.array([], pa.int32()), "cells": pa.array([], pa.binary()), "votes": pa.array([], pa.binary())})
            tree = Tree(*(_bytes(nodes[c], t) for c, t in zip(("feature", "cut", "child"), _TYPES)))
            value = _bytes(nodes["value"], np.float64).reshape(-1, n_values)
            found, votes = [], []
            for i in pc.unique(cells["way"]).to_pylist():
                at, part = nodes["depth"][0].as_py(), cells.filter(pc.equal(cells["way"], i))
                bins, reached = _bytes(part["bins"], np.uint8).reshape(-1, width), None
                voted = np.zeros((len(bins), len(depths), n_values))
                for depth in ways[i]:
                    reached, at = tree.descend(bins, depth - at, reached), depth
                    voted[:, depths.index(depth)] = value[reached]
                found.append(b"".join(part["data"].to_pylist()))
                votes.append(voted.tobytes())
            number = pa.array(nodes["tree"].to_pylist()[:1] * len(found), pa.int32())
            return pa.table({"tree": number, "cells": pa.array(found, pa.binary()), "votes": pa.array(votes, pa.binary())})

        names = [f"_vote{i}" for i in range(len(sizes) * n_values)]

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, rows = [], 0

            def summed() -> pa.RecordBatch:
                keys, at = np.unique(np.concatenate([k for _, k, _ in held]), return_inverse=True)
                votes = np.concatenate([v for _, _, v in held])
                tree = np.repeat([t for t, _, _ in held], [len(k) for _, k, _ in held])
                sums = []
                for trees, depth in sizes:
                    among, voted = tree < trees, votes[:, depths.index(depth)]
                    sums += [np.bincount(at[among], v, len(keys)) for v in voted[among].T]
                sums = [pa.array(v, pa.float64()) for v in sums]
                return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), *sums], ["_cell", *names])

            for batch in batches:
                for tree, cells, votes in zip(*(batch[c] for c in ("tree", "cells", "votes"))):
                    keys = np.frombuffer(cells.as_py(), np.uint64)
                    votes = np.frombuffer(votes.as_py(), np.float64).reshape(-1, len(depths), n_values)
                    held.append((tree.as_py(), keys, votes))
                    rows += len(keys)
                    if rows * len(depths) * n_values > 1 << 21:
                        yield summed()
                        held, rows = [], 0
            if held:
                yield summed()

        coded = dataset.withColumn("_bins", _coder(top["cuts"])(vector_to_array(self.getOrDefault(self.featuresCol))))
        cells = coded.select("_bins").distinct().mapInArrow(deal, "tree int, node int, bins binary, data binary, way int")
        nodes = spark.read.schema(_NODES).parquet(f"{folder}/nodes").where(F.col("tree") < count)
        both = (df.repartition(min(_TASKS // 2, count), "tree", "node").groupBy("tree", "node") for df in (cells, nodes))
        followed = next(both).cogroup(next(both)).applyInArrow(follow, "tree int, cells binary, votes binary")
        votes = followed.mapInArrow(add_up, ", ".join(["_cell long", *(f"{n} double" for n in names)]))
        shares = [
            F.array(*(F.sum(n) / trees for n in names[i * n_values : (i + 1) * n_values])) for i, (trees, _) in enumerate(sizes)
        ]

        @F.arrow_udf("long")
        def key(bins: pa.Array) -> pa.Array:
            return pa.array(_cell_keys(_bytes(bins, np.uint8).reshape(-1, width)).view(np.int64))

        scored = coded.withColumn("_cell", key("_bins"))
        return scored.join(votes.groupBy("_cell").agg(F.array(*shares).alias("_votes")), "_cell", "left").drop("_bins", "_cell")
