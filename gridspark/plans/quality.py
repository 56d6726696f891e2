"""Data-quality jobs: coverage, never-valid cells, catalog checks, sentinel audit
and per-class percentile profiles.

Each one is a single scan of its inputs followed by aggregates keyed by
indicator, cell, month or class; wide tables are aggregated first and only
the small aggregate is unpivoted.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators.percentile import mask_missing
from gridspark.plans import features, inputs
from gridspark.schema import CELL, INDICATORS, KEY, OBS_VARS, SENTINEL, SPEI_VARS, USDM_MODEL_INDICATORS
from gridspark.sources.tables import read_table
from gridspark.sources.tiles import parse_tiles

# Value buckets for exact medians of values in [0, 1]: the median is found in
# one bucket by counting, and only that bucket's distinct values are sorted.
_MEDIAN_BUCKETS = 4096


def lower_median(long: DataFrame, group: list[str], value: str = "v",
                 n_buckets: int = _MEDIAN_BUCKETS) -> DataFrame:
    """Exact lower median per group of values in [0, 1]: the smallest v with
    at least half the group's values <= v.

    Values are counted per (group, bucket); the bucket holding rank
    ceil(n / 2) is found from running bucket counts (a bucket-sized window),
    and only that bucket's distinct values are ranked.  No group is ever
    gathered into one task, however large.
    """
    b = F.least(F.floor(F.col(value) * F.lit(n_buckets)), F.lit(n_buckets - 1)).cast("int")
    keyed = long.filter(F.col(value).isNotNull()).withColumn("__b", b)
    per_bucket = keyed.groupBy(*group, "__b").agg(F.count("*").alias("__nb"))
    w = Window.partitionBy(*group).orderBy("__b")
    run = (per_bucket.withColumn("__through", F.sum("__nb").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("__n", F.sum("__nb").over(Window.partitionBy(*group))))
    target = F.ceil(F.col("__n") / F.lit(2.0))
    chosen = run.filter((F.col("__through") >= target) & (F.col("__through") - F.col("__nb") < target)) \
        .select(*group, "__b", (target - (F.col("__through") - F.col("__nb"))).alias("__r"))
    values = (keyed.join(chosen, [*group, "__b"], "left_semi")
              .groupBy(*group, "__b", F.col(value).alias("__v")).agg(F.count("*").alias("__c")))
    wv = Window.partitionBy(*group).orderBy("__v")
    ranked = values.withColumn("__upto", F.sum("__c").over(wv.rowsBetween(Window.unboundedPreceding, 0))) \
        .join(chosen, [*group, "__b"])
    hit = ranked.filter((F.col("__upto") >= F.col("__r")) & (F.col("__upto") - F.col("__c") < F.col("__r")))
    return hit.select(*group, F.col("__v").alias("median"))


def class_percentile_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per drought class and model indicator: rows, mean and lower-median percentile."""
    frame = features.usdm_training_frame(spark, root)
    long = frame.unpivot(["USDM"], USDM_MODEL_INDICATORS, "feature", "v")
    stats = long.groupBy("USDM", "feature").agg(F.count("*").alias("n_rows"), F.avg("v").alias("mean_pct"))
    med = lower_median(long, ["USDM", "feature"])
    return (stats.join(med, ["USDM", "feature"], "left")
            .select(F.col("USDM").cast("int").alias("USDM"), "feature", "n_rows", "mean_pct",
                    F.col("median").alias("median_pct")))


def usdm_feature_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per model indicator and calendar year: complete training rows and their mean percentile.

    Percentiles rank each cell against its whole record, so a year whose mean
    stands far from the indicator's mean over all years marks a trend or a
    level shift: a model scored on held-out late dates meets it, while a random
    row holdout hides it.  ``shift`` is the year's mean minus that overall mean.
    The rows are folded to one wide row per year (partial averages map-side)
    before the small result is unpivoted.
    """
    frame = features.usdm_training_frame(spark, root)
    wide = frame.groupBy(F.year("time").alias("year")).agg(
        F.count("*").alias("n_rows"), *[F.avg(c).alias(c) for c in USDM_MODEL_INDICATORS])
    long = wide.unpivot(["year", "n_rows"], USDM_MODEL_INDICATORS, "feature", "mean_pct")
    per_feature = Window.partitionBy("feature")
    overall = F.sum(F.col("n_rows") * F.col("mean_pct")).over(per_feature) / F.sum("n_rows").over(per_feature)
    return long.select("feature", "year", "n_rows", "mean_pct", (F.col("mean_pct") - overall).alias("shift"))


def sentinel_blend_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per observed indicator: weekly values interpolated from a -999 month,
    those equal to -999 (masked later) and the blended rest that survive masking.

    Both months that a value is computed from count, also for a week that falls on one of them.
    """
    weekly = features.obs_weekly_interpolated(spark, root, keep_ends=True)
    sentinel = F.lit(SENTINEL)
    aggs = []
    for c in OBS_VARS:
        va, vb = F.col(f"{c}__a"), F.col(f"{c}__b")
        touched = F.coalesce((va == sentinel) | (vb == sentinel), F.lit(False)) & F.col(c).isNotNull()
        aggs += [F.sum(touched.cast("bigint")).alias(f"{c}__t"),
                 F.sum((touched & (F.col(c) == sentinel)).cast("bigint")).alias(f"{c}__m")]
    sums = weekly.agg(*aggs)
    # One row becomes one per indicator; a union of selections would interpolate once for each.
    rows = [F.struct(F.lit(c).alias("feature"), F.coalesce(F.col(f"{c}__t"), F.lit(0)).alias("touched"),
                     F.coalesce(F.col(f"{c}__m"), F.lit(0)).alias("masked")) for c in OBS_VARS]
    out = sums.select(F.inline(F.array(*rows)))
    return out.select("feature", "touched", "masked", (F.col("touched") - F.col("masked")).alias("blended"))


def _coverage(grid: DataFrame, columns: list[str]) -> DataFrame:
    n_cells = grid.select(*CELL).distinct().agg(F.count("*").alias("n_cells"))
    aggs = []
    for c in columns:
        # count(when(...)) is 0, not NULL, for a month where every value is NULL.
        aggs += [F.count(F.when(F.col(c).isNotNull() & (F.col(c) != F.lit(SENTINEL)), 1)).alias(f"{c}__v"),
                 F.count(F.when(F.col(c) == F.lit(SENTINEL), 1)).alias(f"{c}__s")]
    per_time = grid.groupBy("time").agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__v").alias("n_valid"), F.col(f"{c}__s").alias("n_sentinel"))
        for c in columns])).alias("s")
    long = per_time.select("time", stacked).select("time", "s.*")
    return (long.crossJoin(F.broadcast(n_cells))
            .select("feature", "time", "n_valid", "n_sentinel",
                    (F.col("n_cells") - F.col("n_valid") - F.col("n_sentinel")).alias("n_missing")))


def indicator_monthly_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator and month: cells with a valid value, with -999, and with nothing."""
    spei = _coverage(inputs.spei_grid(spark, root), SPEI_VARS)
    obs = _coverage(inputs.obs_grid(spark, root), OBS_VARS)
    return spei.unionByName(obs)


def _never_valid(grid: DataFrame, columns: list[str]) -> DataFrame:
    """Cells of ``grid`` (distinct rows) where a column never holds a valid value."""
    def valid(c):
        v = F.col(c).cast("double")
        return (v.isNotNull() & ~F.isnan(v) & (v != F.lit(SENTINEL))).cast("bigint")

    per_cell = grid.groupBy(*CELL).agg(F.count("*").alias("n_rows"),
                                       *[F.sum(valid(c)).alias(f"{c}__ok") for c in columns])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(f"{c}__ok").alias("ok")) for c in columns])).alias("s")
    return (per_cell.select(*CELL, "n_rows", stacked).filter(F.col("s.ok") == 0)
            .select(F.col("s.feature").alias("feature"), *CELL, "n_rows"))


def cells_never_valid(spark: SparkSession, root: str) -> DataFrame:
    """Cells where an indicator or class is never valid over the whole record."""
    parts = [
        _never_valid(inputs.spei_grid(spark, root), SPEI_VARS),
        _never_valid(inputs.obs_grid(spark, root), OBS_VARS),
        _never_valid(inputs.labels(spark, root).select(*KEY, "USDM"), ["USDM"]),
        _never_valid(inputs.ltd_grid(spark, root), ["LTD"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# Catalog dataset names and the stored tables that hold them.
DATASET_TABLES = {"spei": "spei_tiles", "obs": "obs_grid", "usdm": "usdm_releases", "ltd": "ltd_grid"}


def catalog_conformance(spark: SparkSession, root: str) -> DataFrame:
    """Each catalogued variable against the data: present, and counts of all,
    missing, fill-valued and valid stored values (repeats counted as stored)."""
    catalog = read_table(spark, root, "indicator_catalog").select("variable", "dataset", "fill_value")
    long_parts = []
    column_vars = []
    for dataset, table in DATASET_TABLES.items():
        df = read_table(spark, root, table)
        if table == "spei_tiles":
            parsed = parse_tiles(df)
            long_parts.append(parsed.select(
                F.lit(dataset).alias("dataset"), "variable", F.explode("cells").alias("value")))
            continue
        # Only columns the catalog can name are unpivoted; this list comes from the schema.
        cols = [c for c in df.columns if c not in ("time", "lat", "lon", "ens", "release", "issued_at")]
        column_vars += [(dataset, c) for c in cols]
        if cols:
            long_parts.append(df.select(*[F.col(c).cast("double").alias(c) for c in cols])
                              .unpivot([], cols, "variable", "value")
                              .withColumn("dataset", F.lit(dataset)))
    long = reduce(DataFrame.unionByName, long_parts)
    joined = long.join(F.broadcast(catalog), ["dataset", "variable"])
    missing = F.col("value").isNull() | F.isnan("value")
    fill = F.col("fill_value").isNotNull() & ~missing & (F.col("value") == F.col("fill_value"))
    counts = joined.groupBy("dataset", "variable").agg(
        F.count("*").alias("n_values"), F.sum(missing.cast("bigint")).alias("n_missing"),
        F.sum(fill.cast("bigint")).alias("n_fill"))
    schema_vars = spark.createDataFrame(column_vars, "dataset string, variable string") \
        .withColumn("in_schema", F.lit(True))
    out = (catalog.join(counts, ["dataset", "variable"], "left")
           .join(F.broadcast(schema_vars), ["dataset", "variable"], "left"))
    zero = F.lit(0).cast("bigint")
    return out.select(
        "variable", "dataset",
        (F.col("n_values").isNotNull() | F.coalesce(F.col("in_schema"), F.lit(False))).alias("present"),
        F.coalesce("n_values", zero).alias("n_values"), F.coalesce("n_missing", zero).alias("n_missing"),
        F.coalesce("n_fill", zero).alias("n_fill"),
        (F.coalesce("n_values", zero) - F.coalesce("n_missing", zero) - F.coalesce("n_fill", zero)).alias("n_valid"))
