"""Hard negatives: vectors of another label that lie almost as near as an anchor's own kind.

All vectors are compared with the anchors in cells of a grid, each holding some
of the anchors and some of the rows.  Every vector is summarised: it is cut
into segments, and each segment's mean and deviation are stored.  The products
of the means, plus or minus the products of the deviations, bound the inner
product of two vectors.  A cell starts with one segment per vector, leaves out
all anchors and rows whose bounds miss what is sought, goes on with finer segments,
and scores exactly what remains.

Odd input: rows without an id, a label or a vector, or with a missing or infinite
component, take no part.  Of rows with the same id, the one with the smallest
label, then vector, counts.  Vectors of different lengths are not compared.  Equal scores
are ordered by id.  Scores beyond 64 bits are cut to the largest such number.
An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallykit.llm.storage import saved

#: Every so many ids there is an anchor.
ANCHOR_STEP = 50

#: Positives of an anchor, and negatives of each of them.
POSITIVES, NEGATIVES = 5, 3

#: A negative scores at least and at most this share of the positive, in percent.
LEAST_SHARE, MOST_SHARE = 50, 95

#: Components are multiplied by this and rounded down, so that scores are exact.
SCALE = 256

#: Segments of a vector, from coarse to fine.
SEGMENTS = (1, 4, 16)

#: Anchors and rows of a cell, and how many of them are scored at a time.
CELL_ANCHORS, CELL_ROWS, TILE = 4096, 8192, 1024


class Vectors:
    """Vectors as rows of a matrix, with the summaries of their segments."""

    def __init__(self, packed: pd.Series) -> None:
        size = len(packed.iloc[0]) // 8 if len(packed) else 0
        self.values = np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), size)
        self.levels = []
        for count in SEGMENTS:
            width = max(1, -(-size // count))
            parts = np.pad(self.values, ((0, 0), (0, width * count - size))).reshape(len(packed), count, width)
            means = parts.mean(axis=2)
            spread = np.sqrt(((parts - means[:, :, None]) ** 2).sum(axis=2))
            self.levels.append((means * np.sqrt(width), spread))
        self.longest = float(np.sqrt((self.values**2).sum(axis=1).max(initial=0)))


def scores_within(
    anchors: Vectors, rows: Vectors, a: np.ndarray, r: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchors, rows, scores) of all of ``a`` and ``r`` that may score between ``low`` and ``high``.

    ``low`` and ``high`` hold a number for each of ``a``.
    """
    largest = anchors.longest * rows.longest
    for (means, spread), (row_means, row_spread) in zip(anchors.levels, rows.levels):
        middle, reach = means[a] @ row_means[r].T, spread[a] @ row_spread[r].T + 1e-9 * largest
        possible = (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
        some, any_row = possible.any(axis=1), possible.any(axis=0)
        a, low, high, r = a[some], low[some], high[some], r[any_row]
    # Sums below 2^53 are exact in double precision.
    exact = np.float64 if largest < 1 << 53 else np.longdouble
    return a, r, anchors.values[a].astype(exact) @ rows.values[r].astype(exact).T


class Best:
    """The highest scores that each anchor has met, and the rows' ids; equal scores keep the first met."""

    def __init__(self, anchors: int, count: int) -> None:
        self.scores = np.full((anchors, count), -np.inf, np.longdouble)
        self.ids = np.zeros((anchors, count), np.int64)

    def add(self, a: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.concatenate([self.scores[a].astype(scores.dtype), scores], axis=1)
        every, count = np.arange(len(a)), self.ids.shape[1]
        names = np.concatenate([self.ids[a], np.broadcast_to(ids, (len(a), len(ids)))], axis=1)
        for k in range(count):
            at = scores.argmax(axis=1)
            self.scores[a, k], self.ids[a, k] = scores[every, at], names[every, at]
            scores[every, at] = -np.inf

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(anchor, id, score) of all that was found."""
        a, k = np.nonzero(self.scores > -np.inf)
        top = np.longdouble(np.iinfo(np.int64).max)
        return a, self.ids[a, k], np.clip(self.scores[a, k], -top, top).astype(np.int64)


def _tiles(*members: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    first, second = members
    for i in range(0, len(first), TILE):
        for j in range(0, len(second), TILE):
            yield first[i : i + TILE], second[j : j + TILE]


def nearest_of_label(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """The ``POSITIVES`` best other rows of every anchor's label in one cell."""
    rows = rows.sort_values("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    left, right, best = Vectors(anchors["vector"]), Vectors(rows["vector"]), Best(len(anchors), POSITIVES)
    for label in np.unique(own_labels):
        for a, r in _tiles(np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)):
            low = best.scores[a, -1].astype(float)
            a, r, scores = scores_within(left, right, a, r, low, np.full(len(a), np.inf))
            scores[own_ids[a][:, None] == ids[r]] = -np.inf
            best.add(a, scores, ids[r])
    a, found, scores = best.rows()
    return pd.DataFrame({"anchor_id": own_ids[a], "positive_id": found, "positive_score": scores})


def nearest_in_bands(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
    """For every positive of an anchor, the ``NEGATIVES`` best rows of other labels in its band of scores."""
    rows = rows.sort_values("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    own_ids, own_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    left, right = Vectors(anchors["vector"]), Vectors(rows["vector"])
    lows, highs = np.full((2, len(anchors), POSITIVES), np.inf, np.longdouble)
    highs[:] = -np.inf
    for i, scores in enumerate(anchors["positives"]):
        for p, score in enumerate(map(int, scores)):
            lows[i, p], highs[i, p] = -(-LEAST_SHARE * score // 100), MOST_SHARE * score // 100
    bests = [Best(len(anchors), NEGATIVES) for _ in range(POSITIVES)]
    for a, r in _tiles(np.arange(len(anchors)), np.arange(len(rows))):
        wanted = np.min([np.maximum(lows[a, p], b.scores[a, -1].astype(float)) for p, b in enumerate(bests)], axis=0)
        a, r, scores = scores_within(left, right, a, r, wanted, highs[a].max(axis=1))
        scores[own_labels[a][:, None] == labels[r]] = -np.inf
        for p, best in enumerate(bests):
            inside = (scores >= lows[a, p, None]) & (scores <= highs[a, p, None])
            some = inside.any(axis=1)
            best.add(a[some], np.where(inside[some], scores[some], -np.inf), ids[r])
    found = []
    for p, best in enumerate(bests):
        a, negative, scores = best.rows()
        found.append(pd.DataFrame({"anchor_id": own_ids[a], "place": p, "negative_id": negative, "negative_score": scores}))
    return pd.concat(found)


def packed_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, size, vector) of the rows that take part, ``vector`` holding whole numbers as doubles."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(2)
            numbers = np.floor(values.flatten().to_numpy(zero_copy_only=False) * float(SCALE)).astype("<f8")
            sizes = values.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            ends = np.cumsum(sizes)
            packed = [numbers[e - n : e].tobytes() for n, e in zip(sizes, ends)]
            columns = [*batch.columns[:2], pa.array(sizes, pa.int32()), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "label", "size", "vector"])

    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    one = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))).alias("row")
    )
    return one.select("vec_id", "row.label", "row.embedding").mapInArrow(
        pack, "vec_id long, label long, size int, vector binary"
    )


def mine_hard_negatives(vectors: DataFrame, anchor_step: int = ANCHOR_STEP) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) of table (vec_id, label, embedding)."""
    rows = saved(packed_vectors(vectors), "vectors")
    anchors = rows.filter(F.col("vec_id") % anchor_step == 0)
    row_groups, anchor_groups = 1 + rows.count() // CELL_ROWS, 1 + anchors.count() // CELL_ANCHORS

    def group(count: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    cell = ["size", "anchor_group", "row_group"]
    row_cells = rows.withColumn("row_group", group(row_groups)).withColumn("anchor_group", every(anchor_groups)).groupBy(cell)

    def in_cells(anchors: DataFrame, search, schema: str) -> DataFrame:
        # New column identities: both sides come from the same table.
        anchors = anchors.toDF(*anchors.columns)
        spread = anchors.withColumn("anchor_group", group(anchor_groups)).withColumn("row_group", every(row_groups))
        return spread.groupBy(cell).cogroup(row_cells).applyInPandas(search, schema)

    near = in_cells(anchors, nearest_of_label, "anchor_id long, positive_id long, positive_score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = saved(
        near.withColumn("place", F.row_number().over(by_score) - 1).filter(F.col("place") < POSITIVES), "positives"
    )
    found = F.sort_array(F.collect_list(F.struct("place", "positive_score")))["positive_score"]
    of_anchor = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(found.alias("positives"))
    hard = in_cells(
        anchors.join(of_anchor, "vec_id"), nearest_in_bands, "anchor_id long, place int, negative_id long, negative_score long"
    )
    best = Window.partitionBy("anchor_id", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= NEGATIVES)
    return ranked.join(positives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
