"""Ward hierarchical clustering as Spark rounds.

Clusters A, B with sizes a, b and centroids p, q merge at height
sqrt(2ab / (a + b)) * ||p - q|| (Ward, 1963).  Ward's linkage is reducible,
so any two clusters that are each other's nearest can merge at any time without
changing the tree (Murtagh, 1983).  A round is:

1. space is cut into boxes, each dealt to one task with its clusters;
2. a task merges mutual nearest neighbours for as long as the box's walls are
   farther away than they are from each other, so that no cluster outside can be nearer;
3. merges and remaining clusters are written to the checkpoint folder (lineage cut),
   apart from each other, so that the next round reads only what is left.

A box without walls, which holds all clusters that are left, is merged to the end.

Most merges lie well inside a box, so a few rounds are enough.  Should walls
keep more than nine tenths of the clusters apart, as in many dimensions, a round of
neighbour searches across all boxes follows.

Once at most ``local_limit`` clusters remain (a fixed bound, not a share of the
data) one task finishes the tree with the nearest-neighbour-chain algorithm.
Finally merges are numbered n .. 2n-2 by ascending height, leaves 0 .. n-1 by key.

Tree questions are answered with joins: leaf positions of the drawn
dendrogram and flat cuts use pointer jumping (each node learns its root
path sum in log(depth) self-joins), never a walk on the driver.
"""
from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from segmenta.operators.blocks import DEFAULT_BLOCK
from segmenta.operators.indexing import with_dense_index
from segmenta.session import staged_table, work_path

BAND = 1 << 40  # id band per round; leaf ids and representatives stay below it
LOCAL_LIMIT = 2000
SLICE = 1 << 15  # pairs of clusters compared at once, so that they stay in the processor's cache
TASK_CLUSTERS = 16_384  # clusters dealt to one task, which cuts them into smaller boxes itself
JOINED = 4  # boxes' worth of remaining clusters that are still compared with one another
SAMPLE = 65_536  # clusters from which the driver places the walls between tasks
BOX_SAMPLE = 16  # of them for each box at least

_NN = StructType([StructField("cid", LongType()), StructField("nn", LongType()),
                  StructField("d2", DoubleType()), StructField("draw", LongType())])
_MERGES = StructType([StructField("tmp_id", LongType()), StructField("left_tmp", LongType()),
                      StructField("right_tmp", LongType()), StructField("height", DoubleType()),
                      StructField("size", DoubleType()), StructField("round", LongType()),
                      StructField("seq", LongType())])


def _staged(df: DataFrame) -> DataFrame:
    """Cut the lineage with a written table: checkpoints would hand their growing constraints to the next round's plans."""
    return staged_table(df, "ward-step")


def _pair_order(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """A draw per pair of clusters, the same from both ends."""
    low, high = np.minimum(one, other).astype(np.uint64), np.maximum(one, other).astype(np.uint64)
    mixed = (low * np.uint64(0x9E3779B97F4A7C15)) ^ (high * np.uint64(0xC2B2AE3D27D4EB4F))
    mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (mixed >> np.uint64(2)).astype(np.int64)


def _nearest_of(lid: np.ndarray, sa: np.ndarray, a: np.ndarray, rid: np.ndarray, sb: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the clusters ``rid`` (sizes ``sb``, centroids ``b``) the nearest one to each of ``lid``, a slice at a time.

    Returns positions in ``lid`` and ``rid``, squared heights and draws; a cluster that meets only itself is left out.
    """
    if not len(lid) or not len(rid):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    order = rid.argsort()
    itself = order[np.searchsorted(rid, lid, sorter=order).clip(max=len(rid) - 1)]
    axes, sa = np.ascontiguousarray(b.T), sa[:, None]
    alike = min(sa.min(), sb.min()) == max(sa.max(), sb.max())
    found, step = [], max(1, SLICE // len(rid))
    buffers = np.empty((3, step, len(rid)))
    for at in range(0, len(lid), step):
        here = slice(at, min(at + step, len(lid)))
        d2, part, total = buffers[:, :here.stop - at]
        d2[:] = 0
        for i, axis in enumerate(axes):
            np.subtract(a[here, i, None], axis, out=part)
            part *= part
            d2 += part
        if alike:
            d2 *= sb[0]  # 2ab / (a + b) where a = b
        else:
            np.multiply(sa[here], sb, out=part)
            part *= 2.0
            part /= np.add(sa[here], sb, out=total)
            d2 *= part
        own = np.flatnonzero(rid[itself[here]] == lid[here])
        d2[own, itself[here][own]] = np.inf
        best = d2.min(1)
        row, col = np.divmod(np.flatnonzero((d2 == best[:, None]) & np.isfinite(best)[:, None]), len(rid))
        draw = _pair_order(lid[at + row], rid[col])
        if (row[1:] == row[:-1]).any():  # several are equally near
            order = np.lexsort((draw, row))
            order = order[np.append(True, row[order][1:] != row[order][:-1])]
            row, col, draw = row[order], col[order], draw[order]
        found.append((at + row, col, best[row], draw))
    return tuple(np.concatenate(parts) for parts in zip(*found))


def _nearest(left: pd.DataFrame, right: pd.DataFrame, cols: list[str]) -> pd.DataFrame:
    """Nearest cluster of ``right`` for each one of ``left``."""
    lid, rid = left["cid"].to_numpy(dtype=np.int64), right["cid"].to_numpy(dtype=np.int64)
    row, col, d2, draw = _nearest_of(lid, left["size"].to_numpy(dtype=float), left[cols].to_numpy(dtype=float),
                                     rid, right["size"].to_numpy(dtype=float), right[cols].to_numpy(dtype=float))
    return pd.DataFrame({"cid": lid[row], "nn": rid[col], "d2": d2, "draw": draw})


def _curve_position(active: DataFrame, cols: list[str]):
    """Position of a point on a Z-order curve, on which close points mostly lie close."""
    ends = active.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    bits = min(16, 62 // len(cols))
    low = [ends[f"lo_{c}"] for c in cols]
    width = [(ends[f"hi_{c}"] - ends[f"lo_{c}"]) or 1.0 for c in cols]

    def position(*values: pd.Series) -> pd.Series:
        out = np.zeros(len(values[0]), dtype=np.int64)
        for i, v in enumerate(values):
            step = np.clip((v.to_numpy() - low[i]) / width[i] * (1 << bits), 0, (1 << bits) - 1).astype(np.int64)
            for bit in range(bits):
                out |= (step >> bit & 1) << (bit * len(cols) + i)
        return pd.Series(out)

    # In NumPy: as a column expression it would be some hundred nested terms, compiled anew every round.
    return F.pandas_udf(position, "bigint")(*cols)


def nearest_clusters(active: DataFrame, cols: list[str], block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """(cid, nn, d2): the cluster that each one of ``active`` merges with at the least height.

    Clusters are dealt into blocks of ``block_size`` along a Z-order curve.  The
    nearest one in its own block bounds how far a cluster has to look: it meets
    another block only if the block's bounding box and least size allow a merge
    at or below that height.  The result is exact.  Of several nearest clusters
    the one with the least draw for the pair counts, so large groups of equal
    points pair up in a few rounds.
    """
    placed = with_dense_index(active.withColumn("_z", _curve_position(active, cols)), ["_z", "cid"], "_i")
    placed = placed.select("cid", "size", *cols, F.expr(f"_i div {int(block_size)}").alias("block"))
    own = _staged(placed.groupBy("block").applyInPandas(lambda rows: _nearest(rows, rows, cols), _NN))
    reach = placed.join(own.select("cid", "d2"), "cid", "left").withColumn("d2", F.coalesce("d2", F.lit(float("inf"))))
    boxes = _staged(placed.groupBy("block").agg(
        F.min("size").alias("least"), *[F.min(c).alias(f"lo_{c}") for c in cols],
        *[F.max(c).alias(f"hi_{c}") for c in cols]).withColumnRenamed("block", "other"))
    gap2 = sum((F.greatest(F.col(f"lo_{c}") - F.col(c), F.col(c) - F.col(f"hi_{c}"), F.lit(0.0)) ** 2
                for c in cols), F.lit(0.0))
    floor = 2.0 * F.col("size") * F.col("least") / (F.col("size") + F.col("least")) * gap2
    # The slack covers rounding: a block is passed over only if it surely holds nothing nearer.
    asking = reach.join(boxes, (F.col("block") != F.col("other")) & (floor * (1 - 1e-9) <= F.col("d2")))
    asking = asking.select("cid", "size", *cols, "other", F.pmod(F.xxhash64("cid"), F.lit(1 << 20)).alias("_h"))
    per_block = asking.groupBy("other").agg(F.ceil(F.count(F.lit(1)) / F.lit(4.0 * block_size)).alias("parts"))
    per_block = _staged(per_block)
    asking = asking.join(per_block, "other").withColumn("part", F.col("_h") % F.col("parts")).drop("_h", "parts")
    asked = placed.select(*[F.col(c).alias(c) for c in ["cid", "size", *cols]], F.col("block").alias("other")).join(
        per_block.select("other", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part")), "other")
    others = (asking.groupBy("other", "part").cogroup(asked.groupBy("other", "part"))
              .applyInPandas(lambda left, right: _nearest(left, right, cols), _NN))
    return (own.unionByName(others).groupBy("cid").agg(F.min(F.struct("d2", "draw", "nn")).alias("_b"))
            .select("cid", F.col("_b.nn").alias("nn"), F.col("_b.d2").alias("d2")))


def _cut(x: np.ndarray) -> tuple[int, float]:
    """The axis along which points spread most, and a wall in the widest gap of their middle half (infinite if all are equal)."""
    axis = int(np.ptp(x, axis=0).argmax())
    values = np.sort(x[:, axis])
    gaps, skip = np.diff(values), len(values) // 4
    middle = gaps[skip:len(gaps) - skip]
    at = skip + int(middle.argmax()) if middle.any() else int(gaps.argmax())
    if not gaps[at]:
        return axis, np.inf
    wall = float(values[at] + gaps[at] / 2)
    return axis, wall if wall > values[at] else float(values[at + 1])


def _walls(sample: np.ndarray, boxes: int, low: np.ndarray, high: np.ndarray, found: list, even: bool = False) -> tuple | int:
    """Nested cuts (axis, wall, below, above) of space into about ``boxes`` boxes, whose bounds are added to ``found``.

    With ``even`` each side of a wall gets boxes by its number of points, so that all boxes hold about as many.
    """
    if boxes > 1 and len(sample) > 1:
        axis, wall = _cut(sample)
        if wall < np.inf:
            below, above = high.copy(), low.copy()
            below[axis] = above[axis] = wall
            left = sample[:, axis] < wall
            first = min(max(round(boxes * left.mean()), 1), boxes - 1) if even else boxes // 2
            return axis, wall, _walls(sample[left], first, low, below, found, even), _walls(sample[~left], boxes - first, above, high, found, even)
    found.append((low, high))
    return len(found) - 1


def _box_of(x: np.ndarray, walls: tuple | int) -> np.ndarray:
    if isinstance(walls, int):
        return np.full(len(x), walls)
    axis, wall, below, above = walls
    left = x[:, axis] < wall
    out = np.zeros(len(x), np.int64)
    out[left], out[~left] = _box_of(x[left], below), _box_of(x[~left], above)
    return out


def in_boxes(points: DataFrame, cols: list[str], n: int, boxes: int, even: bool = False) -> DataFrame:
    """The ``n`` points with the ``box`` of space that each lies in, of about ``boxes`` with close points (``even``: about as many in each)."""
    sample = np.array([tuple(r) for r in points.where(F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) < F.lit(int(min(1.0, SAMPLE / n) * (1 << 30)))).select(*cols).collect()]).reshape(-1, len(cols))
    everywhere = np.full(len(cols), np.inf)
    walls = _walls(sample, boxes, -everywhere, everywhere, [], even)

    def place(*values: pd.Series) -> pd.Series:
        return pd.Series(_box_of(np.column_stack([v.to_numpy() for v in values]), walls))

    return points.withColumn("box", F.pandas_udf(place, "bigint")(*cols))


class _Merging:
    """Merges inside the box of one task; ``least`` is the smallest size of any cluster outside."""

    def __init__(self, round_no: int, least: float, box_size: int) -> None:
        self.band, self.least, self.box_size, self.merges = round_no * BAND, least, box_size, []

    def within(self, held: pd.DataFrame, cols: list[str], low: np.ndarray, high: np.ndarray) -> pd.DataFrame:
        """The clusters left in a box, smaller boxes first."""
        if len(held) > self.box_size:
            x = held[cols].to_numpy()
            axis, wall = _cut(x)
            below, above = high.copy(), low.copy()
            if wall < np.inf:
                below[axis] = above[axis] = wall
                left = x[:, axis] < wall
            else:
                left = np.arange(len(held)) % 2 == 0  # equal points: nothing can be nearer, so any two may merge
            held = pd.concat([self.within(held[left], cols, low, below), self.within(held[~left], cols, above, high)], ignore_index=True)
        most = TASK_CLUSTERS if np.isinf([low, high]).all() else JOINED * self.box_size  # without walls the tree ends here
        return held if len(held) > most else self.settled(held, cols, low, high)

    def settled(self, held: pd.DataFrame, cols: list[str], low: np.ndarray, high: np.ndarray) -> pd.DataFrame:
        """Merge mutual nearest neighbours until a wall is nearer than any of them.

        A merge never brings a cluster nearer to others than its parts were, so only
        the new clusters and those whose neighbour is gone search again.
        """
        x, size = held[cols].to_numpy().copy(), held["size"].to_numpy().copy()
        cid, rep = held["cid"].to_numpy().copy(), held["rep"].to_numpy()
        n = len(held)
        alive, stale, slots = np.ones(n, bool), np.ones(n, bool), np.arange(n)
        nn, d2 = np.zeros(n, np.int64), np.zeros(n)
        while alive.sum() > 1:
            asking, held_now = np.flatnonzero(stale), np.flatnonzero(alive)
            row, col, least, _ = _nearest_of(asking, size[asking], x[asking], held_now, size[held_now], x[held_now])
            nn[asking[row]], d2[asking[row]] = held_now[col], least
            gap = np.minimum(x - low, high - x).min(1)
            free = alive & ((d2 == 0) | (d2 <= 2 * size * self.least / (size + self.least) * gap ** 2 * (1 - 1e-9)))
            a = np.flatnonzero(free & free[nn] & (nn[nn] == slots) & (slots < nn))
            if not len(a):
                if stale[free].all():
                    break
                stale = free  # equally near ones may have missed each other
                continue
            b = nn[a]
            total, made = size[a] + size[b], self.band + rep[b]  # each merge uses up one representative, so ids do not repeat
            self.merges.append(pd.DataFrame({"tmp_id": made, "left_tmp": cid[a], "right_tmp": cid[b], "height": np.sqrt(d2[a]), "size": total, "seq": len(self.merges)}))
            x[a] += (x[b] - x[a]) * (size[b] / total)[:, None]  # exact where both are equal
            size[a], cid[a], alive[b] = total, made, False
            changed = np.zeros(n, bool)
            changed[a] = changed[b] = True
            stale = alive & (changed | changed[nn])
        return pd.DataFrame(x[alive], columns=cols).assign(cid=cid[alive], rep=rep[alive], size=size[alive])


def _extent(active: DataFrame) -> tuple[int, float]:
    """How many clusters there are, and the least size of any."""
    return tuple(active.agg(F.count(F.lit(1)), F.min("size")).first())


def merged_in_boxes(active: DataFrame, cols: list[str], m: int, least: float, round_no: int, box_size: int) -> DataFrame:
    """One round over ``m`` clusters of size ``least`` or more: the merges made, and with a null ``left_tmp`` the clusters that are left."""
    wanted = min(math.ceil(m / TASK_CLUSTERS), SAMPLE // BOX_SAMPLE)
    share = F.pmod(F.xxhash64("cid", F.lit(round_no)), F.lit(1 << 30)) < F.lit(int(min(1.0, SAMPLE / m) * (1 << 30)))
    sampled = active.where(share).select(*cols).collect() if wanted > 1 else []
    sample = np.array([tuple(r) for r in sampled]).reshape(-1, len(cols))
    boxes: list[tuple[np.ndarray, np.ndarray]] = []
    everywhere = np.full(len(cols), np.inf)
    walls = _walls(sample, wanted, -everywhere, everywhere, boxes, even=True)

    def place(*values: pd.Series) -> pd.Series:
        return pd.Series(_box_of(np.column_stack([v.to_numpy() for v in values]), walls))

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for box, held in pd.concat([*parts] or [pd.DataFrame({"box": []})]).groupby("box"):
            merging = _Merging(round_no, least, box_size)
            held = held.sort_values("cid").assign(rep=lambda rows: rows["cid"] % BAND)
            left = merging.within(held, cols, *boxes[box])
            rows = pd.concat([left.rename(columns={"cid": "tmp_id"}), *merging.merges], ignore_index=True).assign(round=round_no)
            yield rows.reindex(columns=[f.name for f in schema]).astype({c: "Int64" for c in ("left_tmp", "right_tmp", "seq")})

    schema = StructType(_MERGES.fields + [StructField(c, DoubleType()) for c in cols])
    # Boxes are dealt to as many tasks: they are small in bytes but not in work, so they must not be put together.
    dealt = active.withColumn("box", F.pandas_udf(place, "int")(*cols)).repartitionById(len(boxes), "box")
    return dealt.mapInPandas(run, schema)


def nn_chain(ids: np.ndarray, sizes: np.ndarray, points: np.ndarray, first_id: int):
    """Exact Ward merges of a bounded set of weighted clusters (NN-chain).

    Returns rows (new_id, left, right, height, size, seq) in creation order.
    """
    m = len(ids)
    cent = points.astype(float).copy()
    size = sizes.astype(float).copy()
    alive = np.ones(m, dtype=bool)
    node = ids.astype(np.int64).copy()
    out = []
    chain: list[int] = []
    next_id = first_id
    remaining = m
    while remaining > 1:
        if not chain:
            chain.append(int(np.flatnonzero(alive)[0]))
        a = chain[-1]
        diff = cent - cent[a]
        d2 = 2.0 * size * size[a] / (size + size[a]) * (diff * diff).sum(1)
        d2[~alive] = np.inf
        d2[a] = np.inf
        b = int(np.argmin(d2))
        if len(chain) >= 2 and d2[chain[-2]] <= d2[b]:
            b = chain[-2]
        if len(chain) >= 2 and b == chain[-2]:
            chain.pop()
            chain.pop()
            height = math.sqrt(max(d2[b], 0.0))
            total = size[a] + size[b]
            cent[a] = (size[a] * cent[a] + size[b] * cent[b]) / total
            left, right = sorted((int(node[a]), int(node[b])))
            out.append((next_id, left, right, height, total, len(out)))
            size[a] = total
            alive[b] = False
            node[a] = next_id
            next_id += 1
            remaining -= 1
        else:
            chain.append(b)
    return out


def _finish_fn(cols: list[str], first_id: int, round_no: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("cid")
        rows = nn_chain(pdf["cid"].to_numpy(), pdf["size"].to_numpy(),
                        pdf[cols].to_numpy(dtype=float), first_id)
        return pd.DataFrame(rows, columns=["tmp_id", "left_tmp", "right_tmp", "height",
                                           "size", "seq"]).assign(round=round_no)[
            ["tmp_id", "left_tmp", "right_tmp", "height", "size", "round", "seq"]]
    return run


def _merged_everywhere(active: DataFrame, cols: list[str], round_no: int, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Merge all mutual nearest neighbours once: the merges, and the clusters that are left."""
    nn = _staged(nearest_clusters(active, cols, block_size))
    x, y = nn.alias("x"), nn.alias("y")
    pairs = (x.join(y, (F.col("x.nn") == F.col("y.cid")) & (F.col("y.nn") == F.col("x.cid"))
                    & (F.col("x.cid") < F.col("y.cid")))
             .select(F.col("x.cid").alias("a"), F.col("y.cid").alias("b"), F.col("x.d2").alias("d2")))
    ca = active.select(F.col("cid").alias("a"), F.col("size").alias("sa"), *[F.col(c).alias(f"a_{c}") for c in cols])
    cb = active.select(F.col("cid").alias("b"), F.col("size").alias("sb"), *[F.col(c).alias(f"b_{c}") for c in cols])
    total = F.col("sa") + F.col("sb")
    new_id = (F.lit(round_no * BAND) + F.pmod(F.col("a"), F.lit(BAND))).cast("bigint")
    merged = _staged(pairs.join(ca, "a").join(cb, "b").select(
        new_id.alias("tmp_id"), "a", "b", "d2", total.alias("size"),
        *[((F.col("sa") * F.col(f"a_{c}") + F.col("sb") * F.col(f"b_{c}")) / total).alias(c) for c in cols]))
    merges = merged.select("tmp_id", F.col("a").alias("left_tmp"), F.col("b").alias("right_tmp"),
                           F.sqrt("d2").alias("height"), "size", F.lit(round_no).cast("bigint").alias("round"),
                           F.lit(0).cast("bigint").alias("seq"))
    gone = merged.select(F.explode(F.array("a", "b")).alias("cid"))
    left = active.join(gone, "cid", "left_anti").unionByName(merged.select(F.col("tmp_id").alias("cid"), "size", *cols))
    return merges, _staged(left)


def ward_tree(points: DataFrame, key: str, cols: list[str], weight: str | None = None,
              local_limit: int = LOCAL_LIMIT, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Full Ward merge tree.

    Returns (node_id, <key>, left_id, right_id, height, size): leaves are
    0 .. n-1 in key order with size = weight (1 by default); merges are
    n .. 2n-2 in ascending height, children left_id < right_id.
    """
    spark = points.sparkSession
    folder = work_path(spark, "ward")
    w = F.col(weight).cast("double") if weight else F.lit(1.0)
    leaves = with_dense_index(
        points.select(key, *[F.col(c).cast("double").alias(c) for c in cols], w.alias("size")),
        [key], "node_id")
    active = leaves.select(F.col("node_id").alias("cid"), "size", *cols)
    (n, least), round_no = _extent(active), 0
    m = n
    while m > max(local_limit, 1):
        before, round_no = m, round_no + 1
        boxed = merged_in_boxes(active, cols, m, least, round_no, block_size)
        boxed.withColumn("merged", F.col("left_tmp").isNotNull()).write.partitionBy("merged").parquet(f"{folder}/round={round_no}")
        left = spark.read.schema(boxed.schema).parquet(f"{folder}/round={round_no}/merged=false")
        active = left.select(F.col("tmp_id").alias("cid"), "size", *cols)
        m, least = _extent(active)
        if m > max(local_limit, 0.9 * before):
            round_no += 1
            merges, active = _merged_everywhere(active, cols, round_no, block_size)
            merges.write.parquet(f"{folder}/round={round_no}/merged=true")
            m, least = _extent(active)
    round_no += 1
    final = (active.groupBy(F.lit(0).alias("_g"))
             .applyInPandas(_finish_fn(cols, round_no * BAND, round_no), _MERGES))
    final.write.mode("overwrite").parquet(f"{folder}/round={round_no}/merged=true")
    all_merges = spark.read.schema(_MERGES).parquet(f"{folder}/round=*/merged=true")
    return _number_tree(leaves, all_merges, key, n)


def _number_tree(leaves: DataFrame, merges: DataFrame, key: str, n: int) -> DataFrame:
    ordered = with_dense_index(merges, ["height", "round", "seq", "tmp_id"], "_i")
    ids = ordered.select("tmp_id", (F.col("_i") + F.lit(n)).alias("node_id"))
    lm = ids.select(F.col("tmp_id").alias("left_tmp"), F.col("node_id").alias("_l"))
    rm = ids.select(F.col("tmp_id").alias("right_tmp"), F.col("node_id").alias("_r"))
    one, other = F.coalesce("_l", "left_tmp"), F.coalesce("_r", "right_tmp")  # leaves keep their ids
    numbered = (ordered.join(lm, "left_tmp", "left").join(rm, "right_tmp", "left")
                .select((F.col("_i") + F.lit(n)).alias("node_id"),
                        F.lit(None).cast(leaves.schema[key].dataType).alias(key),
                        F.least(one, other).alias("left_id"), F.greatest(one, other).alias("right_id"),
                        "height", F.col("size").cast("bigint").alias("size")))
    leaf_rows = leaves.select("node_id", key, F.lit(None).cast("bigint").alias("left_id"),
                              F.lit(None).cast("bigint").alias("right_id"),
                              F.lit(0.0).alias("height"), F.col("size").cast("bigint").alias("size"))
    return _staged(leaf_rows.unionByName(numbered))


# ---------------------------------------------------------------- tree questions
def parents(tree: DataFrame) -> DataFrame:
    """(node_id, parent, sibling) for every non-root node."""
    merges = tree.where(F.col("left_id").isNotNull())
    left = merges.select(F.col("left_id").alias("node_id"), F.col("node_id").alias("parent"),
                         F.col("right_id").alias("sibling"))
    right = merges.select(F.col("right_id").alias("node_id"), F.col("node_id").alias("parent"),
                          F.col("left_id").alias("sibling"))
    return left.unionByName(right)


def path_sums(edges: DataFrame, value: str) -> DataFrame:
    """For every node, the sum of ``value`` over itself and all its ancestors.

    Pointer jumping: each round a node adds its current ancestor's partial
    sum and jumps to that ancestor's ancestor, so log2(depth) self-joins
    suffice.  ``edges`` holds (node_id, parent, value) for non-root nodes.
    """
    state = edges.select("node_id", F.col("parent").alias("anc"), F.col(value).alias("acc"))
    state = _staged(state)
    while state.where(F.col("anc").isNotNull()).limit(1).count() > 0:
        up = state.select(F.col("node_id").alias("anc"), F.col("anc").alias("_anc2"),
                          F.col("acc").alias("_acc2"))
        state = _staged(
            state.join(up, "anc", "left")
            .select("node_id", F.col("_anc2").alias("anc"),
                    (F.col("acc") + F.when(F.col("anc").isNotNull(), F.coalesce("_acc2", F.lit(0)))
                     .otherwise(F.lit(0))).alias("acc")))
    return state.select("node_id", F.col("acc").alias(value))


def leaf_positions(tree: DataFrame) -> DataFrame:
    """Start position of every node in the drawn dendrogram.

    At each merge the child with the greater height is drawn first (leaves
    have height 0); equal heights put the smaller node id first.  A node
    drawn second starts after its sibling's leaves.
    """
    info = tree.select("node_id", "height", "size")
    rel = (parents(tree).join(info, "node_id")
           .join(info.select(F.col("node_id").alias("sibling"), F.col("height").alias("sh"),
                             F.col("size").alias("ss")), "sibling"))
    first = (F.col("height") > F.col("sh")) | (
        (F.col("height") == F.col("sh")) & (F.col("node_id") < F.col("sibling")))
    edges = rel.select("node_id", "parent",
                       F.when(first, F.lit(0)).otherwise(F.col("ss")).cast("bigint").alias("offset"))
    sums = path_sums(edges, "offset")
    return (tree.select("node_id").join(sums, "node_id", "left")
            .select("node_id", F.coalesce("offset", F.lit(0)).cast("bigint").alias("position")))


def flat_cuts(tree: DataFrame, key: str, cuts: dict[str, int], positions: DataFrame | None = None) -> DataFrame:
    """Cut a tree at several heights at once: per leaf its key and one label column per name -> k.

    Each cut leaves at most k clusters, numbered 1.. by smallest member key.  Its
    clusters are the nodes directly under the removed merges, k at most, and each
    covers a contiguous range of dendrogram positions; so all leaves are labelled by
    range lookups in one pass.  Pass the tree's ``leaf_positions`` if they are known.
    """
    top = tree.where(F.col("left_id").isNotNull()).orderBy(F.desc("node_id")).limit(max(cuts.values())).collect()
    root = top[0]["node_id"] if top else 0
    clusters = {}
    for name, k in cuts.items():
        height = top[k - 1]["height"] if len(top) >= k else float("-inf")
        removed = {m["node_id"]: m for m in top[:k - 1] if m["height"] > height}
        clusters[name] = {c for m in removed.values() for c in (m["left_id"], m["right_id"])} - set(removed) if removed else {root}
    placed = (leaf_positions(tree) if positions is None else positions).join(tree.select("node_id", "left_id", "size", key), "node_id")
    wanted = sorted(set().union(*clusters.values()))
    ranges = {r["node_id"]: (r["position"], r["position"] + r["size"]) for r in placed.where(F.col("node_id").isin(wanted)).collect()}
    inside = {c: (F.col("position") >= lo) & (F.col("position") < hi) for c, (lo, hi) in ranges.items()}
    leaves = placed.where(F.col("left_id").isNull())
    firsts = leaves.agg(*[F.min(F.when(inside[c], F.col("node_id"))).alias(str(c)) for c in ranges]).first() if ranges else {}
    labels = []
    for name, nodes in clusters.items():
        numbers = [F.when(inside[c], F.lit(i + 1)) for i, c in enumerate(sorted(nodes & set(ranges), key=lambda c: firsts[str(c)]))]
        labels.append(F.coalesce(*numbers, F.lit(None)).cast("int").alias(name))
    return leaves.select(key, *labels)


def flat_clusters(tree: DataFrame, key: str, k: int, name: str = "cluster") -> DataFrame:
    """Cut into at most k clusters, numbered 1.. by smallest member key."""
    return flat_cuts(tree, key, {name: k})


def top_merges(tree: DataFrame, p: int = 12) -> DataFrame:
    """The p - 1 merges with the greatest node ids and their child sizes."""
    columns = ["node_id", "left_id", "right_id", "height", "size"]
    merges = tree.where(F.col("left_id").isNotNull()).orderBy(F.desc("node_id")).limit(p - 1).select(*columns)
    sizes = tree.select(F.col("node_id").alias("part"), F.col("size").alias("part_size"))
    parts = merges.withColumn("part", F.explode(F.array("left_id", "right_id"))).join(sizes, "part")
    return parts.groupBy(*columns).agg(*[F.max(F.when(F.col("part") == F.col(f"{side}_id"), F.col("part_size"))).alias(f"{side}_size")
                                         for side in ("left", "right")])


def relative_k(tree: DataFrame, ratio: float = 0.7) -> DataFrame:
    """k = 1 + number of merges with height >= ratio x the greatest height."""
    merges = tree.where(F.col("left_id").isNotNull())
    top = merges.agg(F.max("height").alias("h")).first()["h"] or 0.0
    threshold = ratio * top
    return merges.agg((F.count_if(F.col("height") >= F.lit(threshold)) + 1).cast("int").alias("k")) \
        .select("k", F.lit(float(top)).alias("max_height"), F.lit(threshold).alias("threshold"))


def merges_above(tree: DataFrame, height: float = 100.0) -> DataFrame:
    """How many merges lie at ``height`` or above, the greatest height, and the points of the tree."""
    leaf = F.col("left_id").isNull()
    return tree.agg(F.count_if(~leaf & (F.col("height") >= F.lit(height))).cast("bigint").alias("merges"),
                    F.max(F.when(~leaf, F.col("height"))).alias("max_height"),
                    F.coalesce(F.sum(F.when(leaf, F.col("size"))), F.lit(0)).cast("bigint").alias("points"))
