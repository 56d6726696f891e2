"""Class-balanced random forests for the weekly drought class and the
long-term class: split, weights, fit, reports and the prediction grid.

The training frame is written once under the checkpoint folder before the
fit, because the forest scans it once per tree level; lineage stays short and
a lost executor re-reads files instead of recomputing the features.  Fitted
models are saved next to it, as a table of their trees' nodes, and reused by the
prediction grid, its tiles and the map layers within the same process.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.scalar import epoch_seconds
from gridspark.operators.clean import complete_cases
from gridspark.operators.ordering import holdout, key_hash, with_row_index
from gridspark.operators.stats import balanced_weights, classification_report
from gridspark.plans import features, inputs
from gridspark.plans.grids import label_grid_template, pack_dense_grid, scatter_to_grid
from gridspark.schema import INDICATORS, KEY, LTD_MODEL_INDICATORS, USDM_MODEL_INDICATORS
from gridspark.session import new_work_dir, work_dir
from gridspark.sources.arrays import write_array_files
from gridspark.sources.sinks import materialize, write_grid, write_table

USDM_FEATURES = ["time_s", "lat", "lon", *USDM_MODEL_INDICATORS, "LTD"]
LTD_FEATURES = ["time_s", "lat", "lon", *LTD_MODEL_INDICATORS]

# Forest settings: 100 trees, Gini impurity, bootstrap rows, floor(sqrt(p))
# features per split, trees as deep as the learner allows.  Node ids are cached (and checkpointed every 10 levels) so deep levels do
# not re-walk every tree, and a larger aggregation buffer lets one pass over
# the rows grow more nodes at once.
FOREST = {"numTrees": 100, "maxDepth": 30, "maxBins": 32, "impurity": "gini",
          "minInstancesPerNode": 1, "subsamplingRate": 1.0, "bootstrap": True,
          "cacheNodeIds": True, "checkpointInterval": 10, "maxMemoryInMB": 1024}

# Rows that a forest is fitted on at most, about; the reports and predictions always cover all.
FIT_ROWS = 30_000

# Trees that are fitted together: the driver holds the growing trees, and those of full depth are large.
TREES_AT_ONCE = 20

# Fitted models of this process, by (tables folder, its version, model name): saved paths.
_FITTED: dict[tuple[str, int, str], dict[str, str]] = {}


def usdm_holdout_split(spark: SparkSession, root: str, seed: int = 1337) -> DataFrame:
    """Every training-frame row with an exact, partition-independent 20% holdout flag."""
    return holdout(features.usdm_training_frame(spark, root), 0.2, seed).select(*KEY, "holdout")


def usdm_class_weights(spark: SparkSession, root: str, seed: int = 1337) -> DataFrame:
    """Balanced class weights over the training (not held-out) rows."""
    split = holdout(features.usdm_training_frame(spark, root), 0.2, seed)
    return balanced_weights(split.filter(~F.col("holdout")), "USDM") \
        .select(F.col("USDM").cast("int").alias("USDM"), "n_rows", "weight")


def training_row_positions(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive 0-based positions of the training rows in key order.

    Positions come from the row counts of each week's latitudes and a row number
    within each, so no task sees more than one line of cells.
    """
    frame = features.usdm_training_frame(spark, root).select(*KEY)
    return with_row_index(frame, KEY, F.struct("time", "lat"), "position").select(*KEY, "position")


def class_index(train: DataFrame, label: str) -> DataFrame:
    """The classes of the training rows with 0-based indices in ascending order (class-sized)."""
    classes = train.select(F.col(label).alias("__cls")).distinct()
    return classes.withColumn("__idx", (F.row_number().over(Window.orderBy("__cls")) - 1).cast("double"))


def training_sample(train: DataFrame, label: str, max_rows: int, seed: int = 42, weight: str = "__w") -> DataFrame:
    """At most about ``max_rows`` rows of ``train`` with their weights, chosen by a hash of the key.

    Half of them are dealt evenly over the classes and half by class size, so a
    rare class keeps its rows. A class weighs ``n / (classes * class count)``
    over all rows of ``train``; its sampled rows share the weight of those left out.
    """
    classes = balanced_weights(train, label).withColumn("k", F.count("*").over(Window.partitionBy())) \
        .withColumn("n", F.sum("n_rows").over(Window.partitionBy()))
    share = F.least(F.lit(1.0), max_rows / 2 / F.col("k") / F.col("n_rows") + max_rows / 2 / F.col("n"))
    classes = classes.select(F.col(label).alias("__cls"), "n_rows", "weight", share.alias("share"))
    rows = train.join(F.broadcast(classes), F.col(label) == F.col("__cls")).where(key_hash(seed) <= F.col("share") * F.lit(2.0 ** 63))
    kept = rows.groupBy("__cls").agg(F.count("*").alias("kept"))
    return rows.join(F.broadcast(kept), "__cls").withColumn(weight, F.col("weight") * F.col("n_rows") / F.col("kept")) \
        .select(*train.columns, weight)


def fit_forest(train: DataFrame, feature_cols: list[str], label: str, seed: int = 42, weight: str | None = None,
               **overrides) -> tuple[DataFrame, DataFrame]:
    """Fit a class-balanced random forest; returns its nodes (see :func:`forest_nodes`) and its class index.

    Rows weigh what the column ``weight`` says, or each class
    ``n / (classes * class count)``; classes may be any integers (-1 included)
    and are indexed for the learner.
    """
    idx = class_index(train, label)
    rows = train.join(F.broadcast(idx), F.col(label) == F.col("__cls"))
    if weight is None:
        rows = rows.join(F.broadcast(balanced_weights(train, label).select(F.col(label).alias("__cls"), F.col("weight").alias("__w"))), "__cls")
    settings = dict(FOREST)
    settings.update(overrides)
    settings.setdefault("featureSubsetStrategy", str(max(1, math.floor(math.sqrt(len(feature_cols))))))
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="__features", handleInvalid="error").transform(rows)
    groups = math.ceil(settings["numTrees"] / TREES_AT_ONCE)

    def fit(k: int) -> RandomForestClassificationModel:
        """The ``k``-th group of trees, all groups nearly equal in size."""
        own = settings | {"numTrees": (settings["numTrees"] + k) // groups, "seed": seed + (k << 20)}
        return RandomForestClassifier(featuresCol="__features", labelCol="__idx", weightCol=weight or "__w", **own).fit(assembled)
    return forest_nodes(map(fit, range(groups)), feature_cols), idx


def forest_nodes(forests: Iterable[RandomForestClassificationModel], feature_cols: list[str]) -> DataFrame:
    """The nodes of all trees of ``forests``, saved under the checkpoint folder.

    A row with a value of at most ``threshold`` in the column ``feature`` goes on to the
    node ``left`` of the same ``tree``, others to ``right``. Leaves have no feature but
    ``shares``, one per class. Each forest is let go before the next is taken,
    and its trees are saved one by one, which takes little of the driver's memory.
    """
    spark, paths = SparkSession.active(), []
    folder = new_work_dir(spark, "forest")
    for forest in forests:
        trees = [(t, f"{folder}/{len(paths) + k}") for k, t in enumerate(forest.trees)]
        with ThreadPoolExecutor(4) as pool:
            paths += pool.map(lambda t: t[0].save(t[1]) or f"{t[1]}/data", trees)
        del forest, trees
    saved = spark.read.parquet(*paths)
    inner, stats = F.col("leftChild") >= 0, F.col("impurityStats")
    total = F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)
    return saved.select(
        F.regexp_extract("_metadata.file_path", r"/(\d+)/data/[^/]*$", 1).cast("int").alias("tree"), F.col("id").alias("node"),
        F.when(inner, F.get(F.array(*map(F.lit, feature_cols)), F.col("split.featureIndex"))).alias("feature"),
        F.when(inner, F.get("split.leftCategoriesOrThreshold", F.lit(0))).alias("threshold"),
        F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.when(~inner, F.transform(stats, lambda x: F.when(total != 0, x / total).otherwise(0.0))).alias("shares"))


def packed_trees(nodes: DataFrame, columns: list[str]) -> pa.Table:
    """One row per tree with its nodes as arrays, packed by tasks so that the driver gets little to hold.

    ``next`` has each node's two successors; a leaf has its row of ``shares`` there.
    """
    def pack(t):
        t = t.sort_by("node")
        feature = pc.fill_null(pc.index_in(t["feature"], value_set=pa.array(columns, pa.string())), -1).to_numpy()
        successors = np.stack([np.searchsorted(t["node"].to_numpy(), t[side].to_numpy()) for side in ("left", "right")], axis=1)
        successors[feature < 0, 0] = np.arange((feature < 0).sum())
        shares = t["shares"].combine_chunks().flatten().to_numpy()
        cells = [feature.astype("<i2"), t["threshold"].to_numpy().astype("<f8"), successors.astype("<i4"), shares.astype("<f8")]
        return pa.table([pa.array([t["tree"][0].as_py()], pa.int32()), *[pa.array([c.tobytes()], pa.binary()) for c in cells]],
                        names=["tree", "feature", "threshold", "next", "shares"])
    return nodes.groupBy("tree").applyInArrow(pack, "tree int, feature binary, threshold binary, next binary, shares binary").toArrow().sort_by("tree")


def vote(trees: pa.Table, x: np.ndarray, classes: int) -> np.ndarray:
    """The class index with most votes for each row of ``x``; a tree's vote is split as the shares of the leaf reached."""
    votes, flat, first = np.zeros((len(x), classes)), x.ravel(), np.arange(len(x)) * x.shape[1]
    for cells in zip(*(trees[c] for c in ("feature", "threshold", "next", "shares"))):
        feature, threshold, successor, shares = (np.frombuffer(c.as_buffer(), kind) for c, kind in zip(cells, ("<i2", "<f8", "<i4", "<f8")))
        feature, successor = feature.astype(np.intp), successor.astype(np.intp)
        at = np.zeros(len(x), np.intp)
        moving = np.arange(len(x) if feature[0] >= 0 else 0)
        here, start = at[moving], first[moving]
        while len(moving):
            right = flat.take(start + feature.take(here)) > threshold.take(here)
            here = successor.take(2 * here + right)
            inner = feature.take(here) >= 0
            if not inner.all():
                at[moving[~inner]] = here[~inner]
                moving, here, start = moving[inner], here[inner], start[inner]
        votes += shares.reshape(-1, classes).take(successor.take(2 * at), axis=0)
    return votes.argmax(axis=1)


def predict(nodes: DataFrame, idx: DataFrame, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Add the class predicted by a forest to ``df``; a missing feature is an error."""
    columns = sorted(r[0] for r in nodes.where("feature is not null").select("feature").distinct().collect())
    classes = np.array([r[0] for r in idx.orderBy("__idx").select("__cls").collect()])
    trees = df.sparkSession.sparkContext.broadcast(packed_trees(nodes, columns))

    @F.pandas_udf(idx.schema["__cls"].dataType)
    def predicted(*values: pd.Series) -> pd.Series:
        x = np.stack(values, axis=1)
        if np.isnan(x).any():
            raise ValueError("a feature of the forest is missing")
        return pd.Series(classes[vote(trees.value, x, len(classes))])
    # A forest without any split needs no feature, but a function needs a column.
    return df.select("*", predicted(*[F.col(c).cast("double") for c in columns] or [F.lit(0.0)]).alias(out))


def _fitted(spark: SparkSession, root: str, name: str, frame_fn, feature_cols, label,
            train_filter=None, seed: int = 42, max_rows: int = 30_000) -> dict[str, str]:
    """Fit a forest on at most about ``max_rows`` training rows, chosen by a hash of the key, and save it.

    Full-depth trees grow with their training rows; reports and predictions cover every row.
    """
    key = (root, inputs.version(spark, root), name)
    if key in _FITTED:
        return _FITTED[key]
    work = new_work_dir(spark, name)
    frame_path = f"{work}/frame"
    split = holdout(frame_fn(spark, root), 0.2, 1337)
    split.write.mode("overwrite").parquet(frame_path)
    frame = spark.read.parquet(frame_path)
    train = frame.filter(train_filter) if train_filter is not None else frame.filter(~F.col("holdout"))
    train = materialize(training_sample(train, label, max_rows, seed), "training_sample")
    model, idx = fit_forest(train, feature_cols, label, seed, "__w")
    model.write.mode("overwrite").parquet(f"{work}/model")
    idx.write.mode("overwrite").parquet(f"{work}/classes")
    _FITTED[key] = {"work": work, "frame": frame_path, "model": f"{work}/model", "classes": f"{work}/classes"}
    return _FITTED[key]


def _load(spark: SparkSession, paths: dict[str, str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(spark.read.parquet(paths[k]) for k in ("frame", "model", "classes"))


def _usdm_model(spark: SparkSession, root: str) -> dict[str, str]:
    return _fitted(spark, root, "usdm_forest", features.usdm_training_frame, USDM_FEATURES, "USDM")


def usdm_forest(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The training frame with its ``holdout`` flag, the fitted drought-class forest and its class index."""
    return _load(spark, _usdm_model(spark, root))


def usdm_classifier(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Train the drought-class forest, write its results and return the holdout report.

    The run leaves the fitted model, the report over all rows beside it
    (``full_report``) and the prediction grid at ``output``.
    """
    paths = _usdm_model(spark, root)
    usdm_prediction_grid(spark, root, output)
    write_table(usdm_full_report(spark, root), f"{paths['work']}/full_report")
    frame, model, idx = _load(spark, paths)
    scored = predict(model, idx, frame.filter(F.col("holdout")))
    return classification_report(scored, "USDM", "prediction")


def usdm_full_report(spark: SparkSession, root: str) -> DataFrame:
    """Report of the same forest over every complete row, training rows included."""
    frame, model, idx = _load(spark, _usdm_model(spark, root))
    return classification_report(predict(model, idx, frame), "USDM", "prediction")


def usdm_prediction_grid(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Predicted classes on the full weekly label grid, written partitioned by year.

    The grid is NULL wherever no complete feature row exists.  Every run
    replaces the grid at ``output``, by default one folder per tables folder
    under the checkpoint root.
    """
    paths = _usdm_model(spark, root)
    frame, model, idx = _load(spark, paths)
    preds = predict(model, idx, frame).select(*KEY, F.col("prediction").cast("int").alias("USDM"))
    paths["grid"] = output or work_dir(spark, "usdm_prediction_grid", root)
    write_grid(scatter_to_grid(preds, label_grid_template(spark, root), ["USDM"]), paths["grid"])
    return spark.read.parquet(paths["grid"]).select(*KEY, "USDM")


def written_predictions(spark: SparkSession, root: str, date: str | None = None) -> DataFrame:
    """The grid last written for these tables; with ``date``, that week read from its year's files only."""
    paths = _usdm_model(spark, root)
    if "grid" not in paths:
        usdm_prediction_grid(spark, root)
    grid = spark.read.parquet(paths["grid"])
    if date is not None:
        day = F.to_timestamp_ntz(F.lit(date))
        grid = grid.filter((F.col("year") == int(date[:4])) & (F.col("time") == day))
    return grid.select(*KEY, "USDM")


def usdm_prediction_array_files(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """The predicted grid as one NetCDF classic file a week in ``folder``, returned with their contents.

    Weeks without any prediction have files too, all NaN. A new run replaces
    the files, by default in one folder per tables folder under the checkpoint root.
    """
    folder = folder or work_dir(spark, "usdm_prediction_files", root)
    return write_array_files(usdm_prediction_tiles(spark, root), folder).select("time", F.col("n_valid").alias("n_predicted"), "content")


def usdm_prediction_tiles(spark: SparkSession, root: str) -> DataFrame:
    """The predicted grid packed into one dense row-major array per week."""
    return pack_dense_grid(written_predictions(spark, root), "USDM", "USDM")


def _ltd_model(spark: SparkSession, root: str) -> dict[str, str]:
    return _fitted(spark, root, "ltd_forest", features.ltd_training_frame, LTD_FEATURES, "LTD")


def ltd_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Holdout report of the long-term-class forest on its 12 features."""
    frame, model, idx = _load(spark, _ltd_model(spark, root))
    return classification_report(predict(model, idx, frame.filter(F.col("holdout"))), "LTD", "prediction")


def usdm_classifier_date_holdout(spark: SparkSession, root: str, split_date: str = "2020-01-01") -> DataFrame:
    """Report of a forest trained before ``split_date`` and scored on the weeks from it on."""
    cut = F.to_timestamp_ntz(F.lit(split_date))
    paths = _fitted(spark, root, f"usdm_forest_before_{split_date}", features.usdm_training_frame,
                    USDM_FEATURES, "USDM", train_filter=F.col("time") < cut)
    frame, model, idx = _load(spark, paths)
    return classification_report(predict(model, idx, frame.filter(F.col("time") >= cut)), "USDM", "prediction")


def usdm_gap_weeks_predicted(spark: SparkSession, root: str) -> DataFrame:
    """Predicted classes where the long-term class is missing, so that maps of predictions have no empty weeks.

    Two forests in a chain: the first predicts the long-term class from the
    row's percentiles, the second takes it as a feature in place of the
    observed one. Neither was trained on these rows. ``observed`` is the
    current class, null where there is none.
    """
    known = inputs.ltd_grid(spark, root).where("LTD is not null").select(*KEY)
    rows = complete_cases(features.weekly_percentiles(spark, root), INDICATORS).join(known, KEY, "left_anti")
    rows = materialize(rows.withColumn("time_s", epoch_seconds("time")), "gap_rows")
    for column, paths in (("LTD", _ltd_model(spark, root)), ("USDM", _usdm_model(spark, root))):
        _, model, idx = _load(spark, paths)
        rows = predict(model, idx, rows, column).withColumn(column, F.col(column).cast("int"))
    observed = inputs.labels(spark, root).select(*KEY, F.col("USDM").alias("observed"))
    return rows.select(*KEY, "LTD", "USDM").join(observed, KEY, "left")
