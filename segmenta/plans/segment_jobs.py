"""Segmentation jobs: fit, choose k, label customers and export sales rows.

The scaled, keyed customer features are materialised once per job (in the
checkpoint folder) and every fit iterates over them with Spark jobs; only
centres, exemplars and score tables reach the driver.  Sales rows are read
again only by the final label join, which executors write out as CSV.
"""
from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from segmenta.operators import affinity, affinity_blocks, kmeans, silhouette, ward
from segmenta.operators.features import FEATURES, RFM, row_weighted_features, scale_rfm
from segmenta.operators.profile import segment_profile, zscore_sample
from segmenta.operators.rfm import attach_by_customer, rfm, rfm_assemble
from segmenta.plans.ingest_jobs import silver_rfm
from segmenta.session import cut_lineage, work_path
from segmenta.sources.exports import csv_export, csv_read
from segmenta.sources.tables import read_table

KEY = "customer_id"
SEED = 42


def _sales(spark, folder):
    return read_table(spark, folder, "order_rows")


def customer_points(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled silver RFM of customers with a recency, materialised once."""
    # Scaling reads its input several times, so the sales rows are reduced first.
    return cut_lineage(scale_rfm(cut_lineage(rfm(_sales(spark, folder)))))


def _points_from_tables(spark: SparkSession, folder: str):
    """Gold jobs read the bronze table and write / read the silver table."""
    bronze = _sales(spark, folder)
    silver = silver_rfm(bronze, work_path(spark, "silver") + "/silver")
    return bronze, silver, cut_lineage(scale_rfm(silver))


def _export(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    path = csv_export(rows, work_path(spark, name) + "/export")
    return csv_read(spark, path, rows.schema)


def _labelled(points: DataFrame, centres: np.ndarray) -> DataFrame:
    return kmeans.assign(points, FEATURES, centres).select(KEY, "cluster")


# ---------------------------------------------------------------- k-means
def kmeans_labels(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    points = customer_points(spark, folder)
    fits = kmeans.fit_kmeans(points, KEY, FEATURES, [k], SEED)
    return _labelled(points, fits[k])


def kmeans_centroids(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    points = customer_points(spark, folder)
    fits = kmeans.fit_kmeans(points, KEY, FEATURES, [k], SEED)
    labelled = kmeans.assign(points, FEATURES, fits[k])
    return (labelled.groupBy("cluster")
            .agg(F.count(F.lit(1)).alias("size"), *[F.avg(c).alias(c) for c in FEATURES]))


def _wcss_rows(points: DataFrame, ks=range(2, 11)) -> list[tuple[int, float]]:
    fits = kmeans.fit_kmeans(points, KEY, FEATURES, list(ks), SEED)
    scores = kmeans.wcss(points, FEATURES, fits)
    rows = [(1, kmeans.total_sum_of_squares(points, FEATURES))]
    rows += [(k, scores[k]) for k in sorted(scores)]
    return rows, fits


def wcss_curve(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _wcss_rows(customer_points(spark, folder))
    schema = StructType([StructField("k", IntegerType()), StructField("wcss", DoubleType())])
    return spark.createDataFrame(rows, schema)


def elbow_table(curve: list[tuple[int, float]]) -> list[tuple]:
    """Ratio (W(k+1) - W(k)) / (W(k) - W(k-1)) for inner k; the least ratio is chosen."""
    w = dict(curve)
    ratios = {}
    for k in sorted(w):
        if k - 1 in w and k + 1 in w:
            den = w[k] - w[k - 1]
            ratios[k] = None if den == 0 else (w[k + 1] - w[k]) / den
        else:
            ratios[k] = None
    valid = [(r, k) for k, r in ratios.items() if r is not None]
    chosen = min(valid)[1] if valid else None
    return [(k, w[k], ratios[k], k == chosen) for k in sorted(w)]


ELBOW_SCHEMA = StructType([StructField("k", IntegerType()), StructField("wcss", DoubleType()),
                           StructField("ratio", DoubleType()), StructField("chosen", BooleanType())])


def elbow_k(spark: SparkSession, folder: str) -> DataFrame:
    rows, _ = _wcss_rows(customer_points(spark, folder))
    return spark.createDataFrame(elbow_table(rows), ELBOW_SCHEMA)


def gold_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """Elbow-chosen k-means segments on every sales row, exported as CSV."""
    bronze, _, points = _points_from_tables(spark, folder)
    rows, fits = _wcss_rows(points)
    chosen = next(r[0] for r in elbow_table(rows) if r[3])
    labels = _labelled(points, fits[chosen])
    return _export(spark, attach_by_customer(bronze, labels), "gold_kmeans")


# ---------------------------------------------------------------- mini-batch
def minibatch_labels(spark: SparkSession, folder: str, k: int = 4) -> DataFrame:
    points = customer_points(spark, folder)
    centres = kmeans.fit_minibatch(points, KEY, FEATURES, [k], 100, SEED)[k]
    labelled = kmeans.assign(points, FEATURES, centres)
    pick = F.element_at(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]),
                        F.col("cluster") + 1)
    return labelled.select(KEY, "cluster", *[pick[i].alias(f"center_{name}")
                                             for i, name in enumerate(RFM)])


def _sweep_labels(points: DataFrame, fits: dict[int, np.ndarray], weight: str | None = None) -> DataFrame:
    cols = [F.col(c) for c in [KEY, *FEATURES] + ([weight] if weight else [])]
    return points.select(*cols, *[kmeans.nearest(FEATURES, c).alias(f"k{k}") for k, c in fits.items()])


def _sweep_scores(points: DataFrame, fits: dict[int, np.ndarray]) -> dict[int, float]:
    res = silhouette.silhouettes(_sweep_labels(points, fits), KEY, FEATURES, [f"k{k}" for k in fits], check=False)
    return {k: res[f"k{k}"]["silhouette"] for k in fits}


def _best_fit(points: DataFrame, fits: dict[int, np.ndarray], weight: str | None = None) -> np.ndarray:
    """Centres of the fit with the highest exact silhouette, of the smaller k on ties."""
    names = {f"k{k}": fits[k] for k in sorted(fits)}
    return names[silhouette.best_labelling(_sweep_labels(points, fits, weight), KEY, FEATURES, list(names), weight)]


def _best_k(scores: dict[int, float]) -> int:
    return min(scores, key=lambda k: (-scores[k], k))


def silhouette_sweep(spark: SparkSession, folder: str) -> DataFrame:
    points = customer_points(spark, folder)
    fits = kmeans.fit_minibatch(points, KEY, FEATURES, range(2, 11), 100, SEED)
    scores = _sweep_scores(points, fits)
    schema = StructType([StructField("k", IntegerType()), StructField("silhouette", DoubleType())])
    return spark.createDataFrame(sorted(scores.items()), schema)


def best_k_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    points = customer_points(spark, folder)
    fits = kmeans.fit_minibatch(points, KEY, FEATURES, range(2, 11), 100, SEED)
    scores = _sweep_scores(points, fits)
    best = _best_k(scores)
    schema = StructType([StructField("k", IntegerType()), StructField("silhouette", DoubleType()),
                         StructField("chosen", BooleanType())])
    return spark.createDataFrame([(k, s, k == best) for k, s in sorted(scores.items())], schema)


def gold_minibatch(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouette-chosen mini-batch k-means segments on every sales row, as CSV."""
    bronze, _, points = _points_from_tables(spark, folder)
    fits = kmeans.fit_minibatch(points, KEY, FEATURES, range(2, 11), 100, SEED)
    labels = _labelled(points, _best_fit(points, fits))
    return _export(spark, attach_by_customer(bronze, labels), "gold_minibatch")


def row_weighted_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    """k-means on RFM repeated per sales row (weights = frequency), k by silhouette."""
    sales = _sales(spark, folder)
    table = cut_lineage(rfm_assemble(sales).where("recency is not null"))
    points = cut_lineage(row_weighted_features(sales, table))
    fits = kmeans.fit_kmeans(points, KEY, FEATURES, range(2, 11), SEED, weight="weight")
    labels = _labelled(points, _best_fit(points, fits, "weight"))
    segments = table.join(labels, KEY, "left")
    return attach_by_customer(sales, segments)


# ---------------------------------------------------------------- Ward
def customer_tree(spark: SparkSession, folder: str) -> DataFrame:
    return ward.ward_tree(customer_points(spark, folder), KEY, FEATURES)


def ward_linkage(spark: SparkSession, folder: str) -> DataFrame:
    return customer_tree(spark, folder)


def ward_cut(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return ward.flat_clusters(customer_tree(spark, folder), KEY, k)


def dendrogram_top(spark: SparkSession, folder: str) -> DataFrame:
    return ward.top_merges(customer_tree(spark, folder), 12)


def dendrogram_leaf_order(spark: SparkSession, folder: str) -> DataFrame:
    tree = customer_tree(spark, folder)
    pos = ward.leaf_positions(tree)
    return tree.where(F.col("left_id").isNull()).join(pos, "node_id").select(KEY, "position")


def ward_k_relative(spark: SparkSession, folder: str) -> DataFrame:
    return ward.relative_k(customer_tree(spark, folder), 0.7)


def _ward_export(spark, folder, k: int | None, wide: bool, name: str) -> DataFrame:
    bronze, silver, points = _points_from_tables(spark, folder)
    tree = ward.ward_tree(points, KEY, FEATURES)
    if k is None:
        k = ward.relative_k(tree, 0.7).first()["k"]
    labels = ward.flat_clusters(tree, KEY, k)
    if wide:
        segments = silver.join(labels, KEY, "left")
        return _export(spark, attach_by_customer(bronze, segments), name)
    return _export(spark, attach_by_customer(bronze, labels), name)


def gold_ward(spark: SparkSession, folder: str) -> DataFrame:
    """Ward segments, k from merge heights, with unscaled RFM on every sales row."""
    return _ward_export(spark, folder, None, True, "gold_ward")


def segment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, rows, mean and median unscaled RFM per segment of the Ward export."""
    return segment_profile(gold_ward(spark, folder))


def gold_ward_notebook(spark: SparkSession, folder: str) -> DataFrame:
    """Ward cut into three segments, narrow export."""
    return _ward_export(spark, folder, 3, False, "gold_ward_three")


def row_weighted_ward(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Ward on RFM repeated per sales row: each customer is one leaf of weight frequency."""
    sales = _sales(spark, folder)
    table = cut_lineage(rfm_assemble(sales).where("recency is not null"))
    points = cut_lineage(row_weighted_features(sales, table))
    tree = ward.ward_tree(points, KEY, FEATURES, weight="weight")
    labels = ward.flat_clusters(tree, KEY, k, "cluster_hc")
    segments = table.join(labels, KEY, "left")
    return attach_by_customer(sales, segments)


NUMERIC = ["row_id", "quantity", "discount", "profit"]
NUMERIC_Z = [f"{c}_z" for c in NUMERIC]


def numeric_row_tree(spark: SparkSession, folder: str) -> DataFrame:
    """Ward tree over the sample-scaled numeric columns of every complete sales row."""
    from segmenta.operators.indexing import with_dense_index
    sales = _sales(spark, folder)
    complete = sales.where(" AND ".join(f"{c} IS NOT NULL" for c in NUMERIC))
    keyed = with_dense_index(complete.select(*NUMERIC, "loaded_at", "source_file", "sales",
                                             "order_id", "customer_id"),
                             NUMERIC + ["loaded_at", "source_file", "sales", "order_id",
                                        "customer_id"], "row_key")
    scaled = cut_lineage(zscore_sample(keyed, NUMERIC, keep=["row_key"]))
    return ward.ward_tree(scaled, "row_key", NUMERIC_Z)


def numeric_row_ward(spark: SparkSession, folder: str) -> DataFrame:
    top = ward.top_merges(numeric_row_tree(spark, folder), 12)
    return top.select("node_id", "height", "size", "left_size", "right_size",
                      (F.col("height") >= F.lit(100.0)).alias("above"))


def ward_merges_above(spark: SparkSession, folder: str) -> DataFrame:
    return ward.merges_above(numeric_row_tree(spark, folder), 100.0)


def ward_microcluster(spark: SparkSession, folder: str, cell: float = 0.25, k: int = 5) -> DataFrame:
    """Approximate Ward for very many customers.

    Customers are first merged by a ``groupBy`` on grid cells of side
    ``cell`` in scaled space (weighted micro-clusters at their centroid);
    exact weighted Ward then runs on the cells, and labels are joined back
    to every customer.  The tree grows with the number of occupied cells,
    not with the customers.
    """
    points = customer_points(spark, folder)
    cell_key = F.concat_ws(":", *[F.floor(F.col(c) / F.lit(cell)).cast("string") for c in FEATURES])
    tagged = points.withColumn("cell", cell_key)
    cells = cut_lineage(tagged.groupBy("cell").agg(
        F.count(F.lit(1)).alias("weight"), *[F.avg(c).alias(c) for c in FEATURES]))
    tree = ward.ward_tree(cells, "cell", FEATURES, weight="weight")
    labels = ward.flat_clusters(tree, "cell", k)
    return tagged.join(labels, "cell").select(KEY, "cell", "cluster")


# ---------------------------------------------------------------- affinity propagation
def _settings(spark: SparkSession, folder: str) -> dict[int, tuple[float, float]]:
    rows = read_table(spark, folder, "ap_settings").orderBy("setting_id").collect()
    return {int(r["setting_id"]): (float(r["damping"]), float(r["preference"])) for r in rows}


def _final_setting(spark: SparkSession, folder: str) -> int:
    row = read_table(spark, folder, "ap_settings").where("is_final").orderBy("setting_id").first()
    return int(row["setting_id"])


AP_REPORT = StructType([StructField("setting_id", IntegerType()), StructField("damping", DoubleType()),
                        StructField("preference", DoubleType()), StructField("clusters", IntegerType()),
                        StructField("converged", BooleanType()), StructField("iterations", IntegerType())])


def _report_rows(settings, report):
    return [(s, *settings[s], int(report[s]["clusters"]), bool(report[s]["converged"]), int(report[s]["iterations"]))
            for s in sorted(settings)]


def affinity_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster count of every (damping, preference) setting, fitted side by side."""
    settings = _settings(spark, folder)
    _, report = affinity.affinity_labels(customer_points(spark, folder), KEY, FEATURES, settings)
    return spark.createDataFrame(_report_rows(settings, report), AP_REPORT)


def affinity_grid_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """The grid with the exact silhouette of each setting; null where it has one cluster or did not settle."""
    settings = _settings(spark, folder)
    points = customer_points(spark, folder)
    labels, report = affinity.affinity_labels(points, KEY, FEATURES, settings)
    wide = labels.groupBy(KEY).pivot("setting", list(settings)).agg(F.first("cluster"))
    usable = [str(s) for s in settings if 2 <= report[s]["clusters"]]
    scores = silhouette.silhouettes(points.join(wide, KEY), KEY, FEATURES, usable, check=False) if usable else {}
    rows = [r + (scores.get(str(r[0]), {}).get("silhouette"),) for r in _report_rows(settings, report)]
    return spark.createDataFrame(rows, StructType(AP_REPORT.fields + [StructField("silhouette", DoubleType())]))


def _final_fit(spark: SparkSession, folder: str, points: DataFrame):
    """Labels, report and setting of the final fit."""
    final = _final_setting(spark, folder)
    setting = _settings(spark, folder)[final]
    labels, report = affinity.affinity_labels(points, KEY, FEATURES, {final: setting}, SEED)
    return labels, report[final], setting


def affinity_propagation(spark: SparkSession, folder: str) -> DataFrame:
    """Exemplar customers at the final setting: one row per customer with its exemplar."""
    labels, report, (damping, preference) = _final_fit(spark, folder, customer_points(spark, folder))
    return labels.select(KEY, "cluster", "exemplar", F.lit(damping).alias("damping"), F.lit(preference).alias("preference"),
                         F.lit(report["clusters"]).cast("int").alias("clusters"), F.lit(report["converged"]).alias("converged"),
                         F.lit(report["iterations"]).cast("int").alias("iterations"))


def affinity_hierarchical(spark: SparkSession, folder: str, block_size: int = 250,
                          damping: float = 0.9) -> DataFrame:
    """Hierarchical AP: exact AP inside blocks, weighted AP over their exemplars,
    then every customer takes its nearest final exemplar."""
    points = customer_points(spark, folder)
    preference = _settings(spark, folder)[_final_setting(spark, folder)][1]
    labels, report = affinity_blocks.affinity_labels(points, KEY, FEATURES, {1: (damping, preference)},
                                                     block_size=block_size)
    rep = report[1]
    return affinity_blocks.exemplar_codes(labels, KEY).select(
        KEY, "cluster", "exemplar", F.lit(rep["clusters"]).cast("int").alias("clusters"),
        F.lit(rep["levels"]).cast("int").alias("levels"),
        F.lit(rep["converged"]).alias("converged"))


def gold_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Grid report, and the segments of its fixed final setting: every sales row with
    unscaled RFM and segment, exported as CSV."""
    bronze, silver, points = _points_from_tables(spark, folder)
    settings, final = _settings(spark, folder), _final_setting(spark, folder)
    labels, grid = affinity.affinity_labels(points, KEY, FEATURES, settings, SEED)
    spark.createDataFrame(_report_rows(settings, grid), AP_REPORT).write.parquet(work_path(spark, "affinity_grid") + "/grid")
    segments = silver.join(labels.where(F.col("setting") == final).select(KEY, "cluster"), KEY, "left")
    exported = _export(spark, attach_by_customer(bronze, segments), "gold_affinity")
    return exported.withColumn("damping_used", F.lit(settings[final][0])) \
        .withColumn("converged", F.lit(bool(grid[final]["converged"])))


# ---------------------------------------------------------------- comparison
def compare_algorithms(spark: SparkSession, folder: str) -> DataFrame:
    """Silhouettes of k-means, mini-batch and Ward for k = 2..9 and of AP at its
    final setting: 25 labellings scored in one distance pass."""
    points = customer_points(spark, folder)
    ks = list(range(2, 10))
    km = kmeans.fit_kmeans(points, KEY, FEATURES, ks, SEED)
    mb = kmeans.fit_minibatch(points, KEY, FEATURES, ks, 100, SEED)
    tree = ward.ward_tree(points, KEY, FEATURES)
    table = points.select(KEY, *FEATURES,
                          *[kmeans.nearest(FEATURES, km[k]).alias(f"kmeans_{k}") for k in ks],
                          *[kmeans.nearest(FEATURES, mb[k]).alias(f"minibatch_{k}") for k in ks])
    cuts = ward.flat_cuts(tree, KEY, {f"ward_{k}": k for k in ks}, cut_lineage(ward.leaf_positions(tree)))
    labels, rep, _ = _final_fit(spark, folder, points)
    table = table.join(cuts, KEY).join(labels.select(KEY, F.col("cluster").alias("affinity")), KEY, "left")
    names = [f"{a}_{k}" for a in ("kmeans", "minibatch", "ward") for k in ks] + ["affinity"]
    scores = silhouette.silhouettes(table, KEY, FEATURES, names, check=False)
    rows = []
    for name in names:
        algo, _, k = name.partition("_")
        res = scores[name]
        kk = int(k) if k else int(rep["clusters"])
        rows.append((algo, kk, res["silhouette"] if res["clusters"] >= 2 else None, int(res["clusters"])))
    schema = StructType([StructField("algorithm", StringType()), StructField("k", IntegerType()),
                         StructField("silhouette", DoubleType()), StructField("clusters", IntegerType())])
    return spark.createDataFrame(rows, schema)
