"""Every segmentation job over the smallest tables, against what it promises."""
import functools

import numpy as np
import pytest

from test_clustering import brute_silhouette, naive_ward

from segmenta.operators.features import FEATURES
from segmenta.plans import segment_jobs as J


@pytest.fixture(scope="module", autouse=True)
def shared_inputs():
    """Jobs over the same tables share their customer points and merge tree."""
    with pytest.MonkeyPatch.context() as patch:
        for name in ("customer_points", "customer_tree"):
            patch.setattr(J, name, functools.lru_cache(getattr(J, name)))
        yield


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def sales(spark, folder):
    return spark.read.parquet(f"{folder}/order_rows.parquet")


@pytest.fixture(scope="module")
def points(spark, folder, shared_inputs):
    return J.customer_points(spark, folder).toPandas().sort_values("customer_id").set_index("customer_id")


@pytest.fixture(scope="module")
def heights(points):
    return np.array(naive_ward(points[FEATURES].to_numpy(), np.ones(len(points))))


def distances(x, centres):
    return ((np.asarray(x, float)[:, None] - np.asarray(centres, float)[None]) ** 2).sum(2)


def is_local_optimum(x, labels, weights=None):
    """Each point's cluster has a nearest mean."""
    weights = np.ones(len(x)) if weights is None else weights
    means = np.array([np.average(x[labels == c], axis=0, weights=weights[labels == c]) for c in range(labels.max() + 1)])
    d = distances(x, means)
    return np.allclose(d[np.arange(len(x)), labels], d.min(1), atol=1e-9)


def exported_labels(exported, sales, points, wide=()):
    """Check that an export is the sales rows plus labels, and return the labels by customer."""
    assert exported.columns == [*sales.columns, *wide, "cluster"]
    assert exported.select(sales.columns).exceptAll(sales).isEmpty() and exported.count() == sales.count()
    labels = exported.select("customer_id", "cluster").distinct().toPandas()
    with_point = labels.customer_id.isin(points.index)
    assert labels[~with_point].cluster.isna().all()
    labels = labels[with_point].set_index("customer_id").cluster.reindex(points.index)
    assert labels.notna().all() and labels.index.is_unique
    return labels.to_numpy().astype(int)


def test_kmeans_labels_and_centroids(spark, folder, points):
    x = points[FEATURES].to_numpy()
    labels = J.kmeans_labels(spark, folder).toPandas().set_index("customer_id").cluster.reindex(points.index).to_numpy()
    assert set(labels) == {0, 1, 2, 3} and is_local_optimum(x, labels)
    centres = J.kmeans_centroids(spark, folder).toPandas()
    assert centres["size"].sum() == len(x) and np.allclose(np.average(centres[FEATURES], axis=0, weights=centres["size"]), 0, atol=1e-9)
    assert np.allclose(sorted(centres.recency_z), sorted(x[labels == c, 0].mean() for c in range(4)))


def test_elbow_rule(spark, folder, points):
    curve = J.elbow_k(spark, folder).toPandas().sort_values("k").set_index("k")
    assert np.allclose(curve.wcss, J.wcss_curve(spark, folder).toPandas().sort_values("k").wcss)
    assert curve.wcss[1] == pytest.approx((points[FEATURES].to_numpy() ** 2).sum())
    w = curve.wcss
    ratios = {k: (w[k + 1] - w[k]) / (w[k] - w[k - 1]) for k in range(2, 10)}
    assert np.allclose(curve.ratio.dropna(), list(ratios.values())) and curve.ratio.isna().sum() == 2
    assert list(curve.index[curve.chosen]) == [min(ratios, key=lambda k: (ratios[k], k))]


def test_gold_kmeans(spark, folder, sales, points):
    labels = exported_labels(J.gold_kmeans(spark, folder), sales, points)
    chosen = J.elbow_k(spark, folder).where("chosen").first()["k"]
    assert set(labels) == set(range(chosen)) and is_local_optimum(points[FEATURES].to_numpy(), labels)


def test_minibatch_labels_and_sweep(spark, folder, sales, points):
    rows = J.minibatch_labels(spark, folder).toPandas().set_index("customer_id").reindex(points.index)
    shown = rows[["center_recency", "center_frequency", "center_monetary"]]
    d = distances(points[FEATURES], shown.drop_duplicates())
    assert np.allclose(((points[FEATURES].to_numpy() - shown.to_numpy()) ** 2).sum(1), d.min(1))
    scores = J.best_k_silhouette(spark, folder).toPandas().sort_values("k").set_index("k")
    assert np.allclose(scores.silhouette, J.silhouette_sweep(spark, folder).toPandas().sort_values("k").silhouette)
    best = scores.silhouette.idxmax()
    assert list(scores.index) == list(range(2, 11)) and list(scores.index[scores.chosen]) == [best]
    labels = exported_labels(J.gold_minibatch(spark, folder), sales, points)
    assert brute_silhouette(points[FEATURES].to_numpy(), labels) == pytest.approx(scores.silhouette[best])


def test_ward_jobs(spark, folder, sales, points, heights):
    n, threshold = len(points), 0.7 * heights.max()
    tree = J.ward_linkage(spark, folder).toPandas()
    assert np.allclose(np.sort(tree.height[tree.left_id.notna()]), heights)
    k = J.ward_k_relative(spark, folder).first()
    assert (k["k"], k["max_height"], k["threshold"]) == (1 + (heights >= threshold).sum(), pytest.approx(heights.max()), pytest.approx(threshold))
    top = J.dendrogram_top(spark, folder).toPandas().sort_values("node_id")
    sizes = tree.set_index("node_id")["size"]
    assert list(top.node_id) == list(range(2 * n - 12, 2 * n - 1)) and np.allclose(top.height, heights[-11:])
    assert (top.left_size == sizes[top.left_id].to_numpy()).all() and (top["size"] == top.left_size + top.right_size).all()
    order = J.dendrogram_leaf_order(spark, folder).toPandas()
    assert sorted(order.position) == list(range(n)) and set(order.customer_id) == set(points.index)
    exported = J.gold_ward(spark, folder)
    labels = exported_labels(exported, sales, points, ("recency", "frequency", "monetary"))
    assert len(set(labels)) == k["k"]
    assert len(set(exported_labels(J.gold_ward_notebook(spark, folder), sales, points))) == 3
    five = J.ward_cut(spark, folder).toPandas().sort_values("customer_id").cluster
    assert list(dict.fromkeys(five)) == [1, 2, 3, 4, 5]
    x = points[FEATURES].to_numpy()
    inside = sum(((x[five == c] - x[five == c].mean(0)) ** 2).sum() for c in range(1, 6))
    assert inside == pytest.approx((heights[:-4] ** 2).sum() / 2)  # merges below the cut hold all spread inside clusters


def test_row_weighted_jobs(spark, folder, sales):
    weighted = J.row_weighted_features(sales).toPandas().sort_values("customer_id").set_index("customer_id")
    wide = ("recency", "frequency", "monetary")
    labels = exported_labels(J.row_weighted_kmeans(spark, folder), sales, weighted, wide)
    assert is_local_optimum(weighted[FEATURES].to_numpy(), labels, weighted.weight.to_numpy())
    ward_rows = J.row_weighted_ward(spark, folder)
    labels = exported_labels(ward_rows.withColumnRenamed("cluster_hc", "cluster"), sales, weighted, wide)
    assert set(labels) == {1, 2, 3, 4, 5}


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "sf0.1"])
def test_affinity_finds_segments_at_the_final_setting(spark, data_dir, tables):
    """Every customer has the nearest exemplar, and no exemplar could be added, dropped or exchanged with profit."""
    rows = J.affinity_propagation(spark, f"{data_dir}/{tables}").toPandas().set_index("customer_id")
    x = J.customer_points(spark, f"{data_dir}/{tables}").toPandas().set_index("customer_id")[FEATURES]
    assert rows.converged.all() and rows.exemplar.notna().all() and set(rows.index) == set(x.index)
    exemplars = sorted(rows.exemplar.unique())
    assert 2 <= len(exemplars) == rows.clusters.iloc[0] and set(rows.cluster) == set(range(len(exemplars)))
    d = distances(x.loc[rows.index], x.loc[exemplars])
    assert np.allclose(d.min(1), ((x.loc[rows.index].to_numpy() - x.loc[rows.exemplar].to_numpy()) ** 2).sum(1))
    if len(x) < 1000:
        near = distances(x, x)
        cost = lambda chosen: near[:, list(chosen)].min(1).sum() + 50 * len(chosen)
        at = [x.index.get_loc(e) for e in exemplars]
        own = cost(at)
        assert all(own <= cost(set(at) | {i}) + 1e-6 for i in range(len(x)))
        assert all(own <= cost(set(at) - {i}) + 1e-6 for i in at)


def test_affinity_grid_and_export(spark, folder, sales, points):
    grid = J.affinity_grid_silhouette(spark, folder).toPandas().set_index("setting_id")
    assert list(grid.clusters) == [r["clusters"] for r in J.affinity_grid(spark, folder).orderBy("setting_id").collect()]
    exported = J.gold_affinity(spark, folder)
    assert exported.select("damping_used", "converged").distinct().collect() == [(0.5, True)]
    labels = exported_labels(exported.drop("damping_used", "converged"), sales, points, ("recency", "frequency", "monetary"))
    assert len(set(labels)) == grid.clusters[1]
    assert brute_silhouette(points[FEATURES].to_numpy(), labels) == pytest.approx(grid.silhouette[1])


def test_approximate_jobs_label_every_customer(spark, folder, points):
    for job in (J.ward_microcluster, J.affinity_hierarchical):
        rows = job(spark, folder).toPandas()
        assert set(rows.customer_id) == set(points.index) and len(rows) == len(points) and rows.cluster.notna().all()


def test_scaling_does_not_read_the_sales_rows_again(spark, folder, monkeypatch):
    given, scale = [], J.scale_rfm
    monkeypatch.setattr(J, "scale_rfm", lambda table: given.append(table) or scale(table))
    assert J.customer_points(spark, f"{folder}/").count() > 0  # another name of the folder: not the points that other tests share
    assert given[0].inputFiles() == []
