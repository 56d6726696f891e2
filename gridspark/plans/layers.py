"""Map-ready layers: styled cells with edges for one week or for every week.

A layer is the clipped product of the latitude and longitude axes (cell
edges computed on the whole axis, before clipping) left-joined with the
classes of the chosen week.  A single-week layer filters the label or
prediction table on ``time``, which Catalyst pushes through the label merge
to the Parquet scan (and, on a table partitioned by year, to the partition
directories).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.functions.scalar import severity_category, severity_color
from gridspark.plans import inputs
from gridspark.schema import CONUS_EXTENT, DEFAULT_HALF_CELL, DEFAULT_MAP_DATE, KEY
from gridspark.session import new_work_dir
from gridspark.sources.sinks import write_grid


def axis_bounds(values: DataFrame, axis: str, half_cell: float = DEFAULT_HALF_CELL) -> DataFrame:
    """Edges of each centre of an axis: midway between neighbours, mirrored at the ends.

    Output ``center, lower, upper``.  An axis holds grid-many values, so the
    unpartitioned window is fine.
    """
    centres = values.select(F.col(axis).cast("double").alias("center")).distinct()
    w = Window.orderBy("center")
    prev, nxt = F.lag("center").over(w), F.lead("center").over(w)
    with_n = centres.withColumn("prev", prev).withColumn("next", nxt)
    lower = (F.when(F.col("prev").isNotNull(), (F.col("prev") + F.col("center")) / 2)
             .when(F.col("next").isNotNull(), F.col("center") - (F.col("next") - F.col("center")) / 2)
             .otherwise(F.col("center") - F.lit(half_cell)))
    upper = (F.when(F.col("next").isNotNull(), (F.col("center") + F.col("next")) / 2)
             .when(F.col("prev").isNotNull(), F.col("center") + (F.col("center") - F.col("prev")) / 2)
             .otherwise(F.col("center") + F.lit(half_cell)))
    return with_n.select("center", lower.alias("lower"), upper.alias("upper"))


def map_cell_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Cell edges for every latitude and longitude centre of the label grid."""
    rel = inputs.releases(spark, root)
    return (axis_bounds(rel, "lat").withColumn("axis", F.lit("lat"))
            .unionByName(axis_bounds(rel, "lon").withColumn("axis", F.lit("lon")))
            .select("axis", "center", "lower", "upper"))


def clipped_cells(lats: DataFrame, lons: DataFrame, extent: dict[str, float] = CONUS_EXTENT) -> DataFrame:
    """The map mesh: every latitude x longitude with edges, centres inside the extent."""
    lat_b = axis_bounds(lats, "lat").filter(F.col("center").between(extent["south"], extent["north"])) \
        .select(F.col("center").alias("lat"), F.col("lower").alias("lat_min"), F.col("upper").alias("lat_max"))
    lon_b = axis_bounds(lons, "lon").filter(F.col("center").between(extent["west"], extent["east"])) \
        .select(F.col("center").alias("lon"), F.col("lower").alias("lon_min"), F.col("upper").alias("lon_max"))
    return lat_b.crossJoin(F.broadcast(lon_b))


def styled(df: DataFrame, label: str = "USDM") -> DataFrame:
    return df.select("time", "lat", "lon", "lat_min", "lat_max", "lon_min", "lon_max",
                     F.col(label).cast("int").alias("USDM"),
                     severity_category(label).alias("category"), severity_color(label).alias("color"))


def map_layer(classes: DataFrame, axes_source: DataFrame, times: DataFrame,
              date: str | None, extent: dict[str, float] = CONUS_EXTENT) -> DataFrame:
    """Styled layer of ``classes`` (key + USDM) on the clipped mesh of ``axes_source``.

    With ``date`` the layer covers that week only, and is empty when the
    week is not one of ``times``; otherwise it covers every time.
    """
    mesh = clipped_cells(axes_source, axes_source, extent)
    if date is not None:
        day = F.to_timestamp_ntz(F.lit(date))
        times = times.filter(F.col("time") == day)
        classes = classes.filter(F.col("time") == day)
        frame = mesh.crossJoin(F.broadcast(times))
    else:
        # The mesh comes out of axis-sized windows in one partition; spread it
        # before multiplying it by every week, so each task builds a share.
        n = int(mesh.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        frame = mesh.repartition(n, "lat", "lon").crossJoin(F.broadcast(times))
    joined = frame.join(classes.select(*KEY, "USDM"), KEY, "left")
    return styled(joined)


def usdm_observed_map_layer(spark: SparkSession, root: str, date: str = DEFAULT_MAP_DATE) -> DataFrame:
    """Observed classes of one week as styled cells with edges."""
    rel = inputs.releases(spark, root)
    return map_layer(inputs.labels(spark, root), rel, rel.select("time").distinct(), date)


def usdm_map_layers_all_weeks(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Layers of observed classes for every week, written partitioned by year."""
    rel = inputs.releases(spark, root)
    layers = map_layer(inputs.labels(spark, root), rel, rel.select("time").distinct(), None)
    path = output or new_work_dir(spark, "usdm_map_layers")
    write_grid(layers, path)
    return spark.read.parquet(path).drop("year")


def usdm_predicted_map_layer(spark: SparkSession, root: str, date: str = DEFAULT_MAP_DATE) -> DataFrame:
    """Predicted classes of one week as styled cells with edges."""
    from gridspark.plans import models
    grid = models.written_predictions(spark, root, date)
    return map_layer(grid, grid, grid.select("time").distinct(), date)


def map_agreement_for_date(spark: SparkSession, root: str, date: str = DEFAULT_MAP_DATE) -> DataFrame:
    """Observed against predicted class, cell by cell, for one week of the map."""
    observed = usdm_observed_map_layer(spark, root, date).select(*KEY, F.col("USDM").alias("observed"))
    from gridspark.plans import models
    predicted = models.written_predictions(spark, root, date) \
        .select(*KEY, F.col("USDM").alias("predicted"))
    both = observed.join(predicted, KEY).filter(F.col("observed").isNotNull() & F.col("predicted").isNotNull())
    return both.groupBy("observed", "predicted").agg(F.count("*").alias("n"))
