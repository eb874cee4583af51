import numpy as np
import pandas as pd
import pytest

from segmenta.operators import  ward
from segmenta.operators.features import FEATURES

COLS = ["x", "y", "z"]


def blobs(seed=0, per=40, dup=True):
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0, 0], [6, 0, 0], [0, 6, 0], [0, 0, 6]], dtype=float)
    pts = np.vstack([c + rng.normal(scale=0.7, size=(per, 3)) for c in centres])
    if dup:
        pts[1] = pts[0]  # an identical pair
    pdf = pd.DataFrame(pts, columns=COLS)
    pdf.insert(0, "customer_id", [f"C{i:04d}" for i in range(len(pdf))])
    return pdf


def brute_silhouette(x, lab, w=None):
    w = np.ones(len(x)) if w is None else w
    d = np.sqrt(((x[:, None, :] - x[None]) ** 2).sum(2))
    scores = []
    for i in range(len(x)):
        own = lab == lab[i]
        size = w[own].sum()
        if size <= 1:
            scores.append(0.0)
            continue
        a = (d[i, own] * w[own]).sum() / (size - 1)
        b = min((d[i, lab == c] * w[lab == c]).sum() / w[lab == c].sum() for c in set(lab) if c != lab[i])
        scores.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.average(scores, weights=w))


def naive_ward(x, w):
    clusters = {i: (w[i], x[i]) for i in range(len(x))}
    heights, nxt = [], len(x)
    while len(clusters) > 1:
        keys = sorted(clusters)
        best = None
        for i, a in enumerate(keys):
            for b in keys[i + 1:]:
                (sa, pa), (sb, pb) = clusters[a], clusters[b]
                h = np.sqrt(2 * sa * sb / (sa + sb)) * np.linalg.norm(pa - pb)
                if best is None or h < best[0]:
                    best = (h, a, b)
        h, a, b = best
        (sa, pa), (sb, pb) = clusters.pop(a), clusters.pop(b)
        clusters[nxt] = (sa + sb, (sa * pa + sb * pb) / (sa + sb))
        nxt += 1
        heights.append(h)
    return sorted(heights)


def test_nn_chain_matches_greedy_ward():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(50, 3))
    x[4] = x[9]
    w = rng.integers(1, 4, 50).astype(float)
    got = sorted(r[3] for r in ward.nn_chain(np.arange(50), w, x, 100))
    assert np.allclose(got, naive_ward(x, w))


def test_ward_rounds_match_single_task_and_tree_facts(spark):
    pdf = blobs(per=30)
    df = spark.createDataFrame(pdf)
    local = ward.ward_tree(df, "customer_id", COLS).toPandas()
    rounds = ward.ward_tree(df, "customer_id", COLS, local_limit=20, block_size=32).toPandas()
    n = len(pdf)
    for tree in (local, rounds):
        merges = tree[tree.left_id.notna()].sort_values("node_id")
        assert len(merges) == n - 1 and list(merges.node_id) == list(range(n, 2 * n - 1))
        assert (merges.left_id < merges.right_id).all()
        assert (merges.height.diff().dropna() >= -1e-12).all()
        x = pdf[COLS].to_numpy()
        assert (merges.height ** 2).sum() / 2 == pytest.approx(((x - x.mean(0)) ** 2).sum())
    h1 = np.sort(local.height[local.left_id.notna()])
    h2 = np.sort(rounds.height[rounds.left_id.notna()])
    assert np.allclose(h1, h2)
    leaves = local[local.left_id.isna()].sort_values("node_id")
    assert list(leaves.customer_id) == sorted(pdf.customer_id)


def test_ward_cut_and_positions(spark):
    pdf = blobs(per=25)
    tree = ward.ward_tree(spark.createDataFrame(pdf), "customer_id", COLS)
    cut = ward.flat_clusters(tree, "customer_id", 4).toPandas()
    assert sorted(cut.cluster.unique()) == [1, 2, 3, 4]
    firsts = cut.sort_values("customer_id").groupby("cluster").customer_id.first()
    assert list(firsts) == sorted(firsts)
    truth = np.repeat(np.arange(4), 25)
    merged = cut.merge(pdf.assign(truth=truth), on="customer_id")
    assert (merged.groupby("truth").cluster.nunique() == 1).all()
    pos = ward.leaf_positions(tree).toPandas().merge(tree.toPandas(), on="node_id")
    leaf_pos = pos[pos.left_id.isna()].position
    assert sorted(leaf_pos) == list(range(len(pdf)))
    for r in pos[pos.left_id.notna()].itertuples():
        kids = pos[pos.node_id.isin([r.left_id, r.right_id])]
        assert kids.position.min() == r.position


def test_nearest_clusters_match_all_pairs(spark):
    rng = np.random.default_rng(8)
    x = np.vstack([rng.normal(size=(500, 3)), rng.normal(scale=0.01, size=(200, 3)) + 5, [[900.0, 0, 0]]])
    pdf = pd.DataFrame(x, columns=COLS).assign(cid=np.arange(len(x)), size=rng.integers(1, 50, len(x)).astype(float))
    got = ward.nearest_clusters(spark.createDataFrame(pdf), COLS, block_size=32).toPandas().sort_values("cid")
    size = pdf["size"].to_numpy()
    d2 = ((x[:, None] - x[None]) ** 2).sum(2) * 2 * size[:, None] * size / (size[:, None] + size)
    np.fill_diagonal(d2, np.inf)
    assert len(got) == len(x) and np.allclose(got.d2, d2.min(1))
    assert np.allclose(d2[got.cid, got.nn], d2.min(1))


def test_clusters_held_apart_by_walls_are_not_searched_again(monkeypatch):
    x = np.vstack([np.column_stack([np.arange(200) * 10.0, np.full(200, 0.1)]), np.column_stack([np.arange(20) * 100.0, np.full(20, 50.0)])])
    x = np.vstack([x, x[200:] + 0.01])  # 20 close pairs far from all walls
    held = pd.DataFrame(x, columns=["x", "y"]).assign(cid=np.arange(240), rep=np.arange(240), size=1.0)
    asked, search = [], ward._nearest_of
    monkeypatch.setattr(ward, "_nearest_of", lambda *given: asked.append(len(given[0])) or search(*given))
    merging = ward._Merging(1, 1.0, 2048)
    left = merging.settled(held, ["x", "y"], np.array([-1e3, 0.0]), np.array([1e4, 100.0]))
    assert len(left) == 220 and sum(map(len, merging.merges)) == 20
    assert sum(asked) < 300


def test_ward_merges_many_equal_points(spark):
    df = spark.range(600).selectExpr("id AS k", "double(id % 2) AS x", "double(0) AS y")
    tree = ward.ward_tree(df, "k", ["x", "y"], local_limit=10, block_size=64).toPandas()
    merges = tree[tree.left_id.notna()]
    assert len(merges) == 599 and (merges.height == 0).sum() == 598
    assert merges.height.max() == pytest.approx(np.sqrt(300))


def test_boxes_give_the_same_tree_as_one_task(spark):
    """Points on a lattice, in groups of equal ones and spread out, merged across many small boxes."""
    rng = np.random.default_rng(12)
    x = np.vstack([rng.integers(0, 4, (300, 3)) + 0.01 * rng.normal(size=(300, 3)), rng.normal(size=(200, 3)), np.ones((60, 3))])
    pdf = pd.DataFrame(x, columns=COLS).assign(k=np.arange(len(x)))
    heights = []
    for box in (16, 2048):
        tree = ward.ward_tree(spark.createDataFrame(pdf), "k", COLS, local_limit=5, block_size=box).toPandas()
        merges = tree[tree.left_id.notna()].sort_values("node_id")
        assert list(merges.node_id) == list(range(len(x), 2 * len(x) - 1)) and merges["size"].max() == len(x)
        heights.append(merges.height.to_numpy())
    assert np.allclose(heights[0], heights[1]) and np.allclose(heights[0], sorted(r[3] for r in ward.nn_chain(pdf.k.to_numpy(), np.ones(len(x)), x, 1000)))


def test_what_fits_in_one_task_is_merged_there_to_the_end(spark, monkeypatch):
    x = np.random.default_rng(4).normal(size=(700, 3))
    df = spark.createDataFrame(pd.DataFrame(x, columns=COLS).assign(k=np.arange(len(x))))
    rounds, one_round = [], ward.merged_in_boxes
    monkeypatch.setattr(ward, "merged_in_boxes", lambda active, cols, m, *more: rounds.append(m) or one_round(active, cols, m, *more))
    wanted = sorted(r[3] for r in ward.nn_chain(np.arange(len(x)), np.ones(len(x)), x, 1000))
    for most, alone in ((1000, 1), (200, None)):  # in one task, and in several with walls between them
        rounds.clear()
        monkeypatch.setattr(ward, "TASK_CLUSTERS", most)
        tree = ward.ward_tree(df, "k", COLS, local_limit=5, block_size=16)
        assert np.allclose(sorted(r.height for r in tree.where("left_id is not null").collect()), wanted)
        assert len(rounds) == alone or not alone and len(rounds) > 1 and rounds[-1] <= most


def test_merge_counts_leave_out_leaves(spark):
    rows = [(0, None, None, 0.0, 2), (1, None, None, 0.0, 3), (2, None, None, 0.0, 1), (3, 0, 1, 0.0, 5), (4, 2, 3, 7.0, 6)]
    schema = "node_id long, left_id long, right_id long, height double, size long"
    assert ward.merges_above(spark.createDataFrame(rows, schema), 0.0).first() == (2, 7.0, 6)
    assert ward.merges_above(spark.createDataFrame(rows[:1], schema), 0.0).first() == (0, None, 2)
    assert ward.merges_above(spark.createDataFrame([], schema)).first() == (0, None, 0)


def test_top_merges_look_up_their_parts_once(spark, scratch):
    rows = [(0, None, None, 0.0, 2), (1, None, None, 0.0, 3), (2, None, None, 0.0, 1), (3, 0, 1, 1.0, 5), (4, 2, 3, 7.0, 6)]
    spark.createDataFrame(rows, "node_id long, left_id long, right_id long, height double, size long").write.parquet(f"{scratch}/tree")
    tree = spark.read.parquet(f"{scratch}/tree")
    top = ward.top_merges(tree)
    assert sorted(top.collect()) == [(3, 0, 1, 1.0, 5, 2, 3), (4, 2, 3, 7.0, 6, 1, 5)]
    assert top._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 2  # once for the merges, once for all their parts
    assert ward.top_merges(tree, 2).collect() == [(4, 2, 3, 7.0, 6, 1, 5)]
    assert ward.top_merges(tree.where("left_id is null")).collect() == []


def test_boxes_hold_about_as_many_clusters_where_space_is_filled_unevenly():
    points = np.exp(2 * np.random.default_rng(5).standard_normal((8192, 3)))
    everywhere = np.full(3, np.inf)
    walls = ward._walls(points, 64, -everywhere, everywhere, [], even=True)
    held = np.bincount(ward._box_of(points, walls))
    assert len(held) == 64 and held.max() < 4 * len(points) / 64
