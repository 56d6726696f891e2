"""Structured Streaming jobs over the delivery feeds.

Every job reads its feed with ``readStream`` (new files of a folder, in
arrival order), keeps its progress in a checkpoint folder and updates its
tables in ``foreachBatch``.  Tables are partitioned by year, and a batch
rewrites only the year partitions it touches (dynamic partition overwrite),
after staging the merged rows under the batch's id.  Every update is
idempotent: replaying a batch after a failure, or receiving a row twice,
yields the same tables, so a restart resumes without loss or double
counting.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridspark.operators.clean import clean_obs_grid
from gridspark.operators.percentile import mask_missing, percentile_rank
from gridspark.operators.temporal import interpolate_time
from gridspark.plans import inputs
from gridspark.schema import CELL, CELL_ID, KEY, OBS_VARS, SPEI_VARS
from gridspark.session import work_dir
from gridspark.sources.tables import nan_to_null, table_path
from gridspark.sources.tiles import flatten_tiles, malformed_tiles, parse_tiles

_NULL_CLASS = -2147483648


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _read_years(spark: SparkSession, path: str, years: list[int], columns: list[str]) -> DataFrame | None:
    """Rows of a year-partitioned table in the given years (partition-pruned), or None."""
    if not _exists(spark, path):
        return None
    return spark.read.parquet(path).filter(F.col("year").isin(years)).select(*columns)


def _staged(spark: SparkSession, staging: str) -> bool:
    return _exists(spark, f"{staging}/_SUCCESS")


def _swap(spark: SparkSession, staging: str, path: str, partition: str) -> None:
    """Replace the partitions of ``path`` that the staged rows cover.

    A swap cut short leaves partitions missing, so a batch that runs again and
    finds its rows staged repeats the swap instead of merging with what is left.
    """
    (spark.read.parquet(staging).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def _replace_years(df: DataFrame, path: str, staging: str) -> None:
    """Stage ``df`` (rows of some years), then replace exactly those year partitions of ``path``."""
    df.withColumn("year", F.year("time")).write.mode("overwrite").parquet(staging)
    _swap(df.sparkSession, staging, path, "year")


def _years(df: DataFrame) -> list[int]:
    """Calendar years present in a batch: at most a few dozen values."""
    return [r[0] for r in df.select(F.year("time")).distinct().collect()]


def run_available_now(stream: DataFrame, process, checkpoint: str) -> None:
    """Drain everything the source holds now through ``process`` and stop."""
    query = (stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def file_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """New Parquet files under ``source`` as a stream, oldest first, with the source's schema.

    ``source`` is a folder that receives files, or one file (then its
    folder is watched for that file name only).
    """
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    if _is_file(spark, source):
        folder, name = source.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(source)


# ---------------------------------------------------------------- labels


def latest_per_key(rows: DataFrame, label: str = "USDM") -> DataFrame:
    """For each cell-week the row of its greatest release; fails if a release carries two classes."""
    per_release = rows.groupBy(*KEY, "release").agg(
        F.count_distinct(F.coalesce(F.col(label), F.lit(_NULL_CLASS))).alias("n_classes"),
        F.max(label).alias(label), F.min("issued_at").alias("issued_at"))
    checked = per_release.withColumn(label, F.when(
        F.col("n_classes") > 1,
        F.raise_error(F.lit("one release carries two different classes for the same cell-week")))
        .otherwise(F.col(label)))
    best = checked.groupBy(*KEY).agg(F.max(F.struct("release", label, "issued_at")).alias("b"))
    return best.select(*KEY, F.col(f"b.{label}").cast("int").alias(label), "b.release", "b.issued_at")


def upsert_labels(batch: DataFrame, table: str, staging: str) -> list[int]:
    """Merge a batch of release rows into the label table; returns the years touched."""
    spark = batch.sparkSession
    rows = batch.select(*KEY, "USDM", "release", "issued_at")
    years = _years(rows)
    if not years:
        return years
    if _staged(spark, staging):
        _swap(spark, staging, table, "year")
        return years
    cols = [*KEY, "USDM", "release", "issued_at"]
    old = _read_years(spark, table, years, cols)
    merged = latest_per_key(rows if old is None else rows.unionByName(old))
    _replace_years(merged, table, staging)
    return years


def usdm_release_stream_merge(spark: SparkSession, root: str, work: str | None = None,
                              max_files: int | None = None) -> DataFrame:
    """Apply the release feed as it arrives to the current label table; returns the table."""
    work = work or work_dir(spark, "label_stream", root)
    table = f"{work}/labels"

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_labels(batch, table, f"{work}/staging/labels/{batch_id}")

    run_available_now(file_stream(spark, table_path(root, "usdm_releases"), max_files), process,
                      f"{work}/checkpoint")
    return spark.read.parquet(table).select(*KEY, "USDM", "release", "issued_at")


def usdm_weekly_class_area_stream(spark: SparkSession, root: str, work: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    """Per-week class counts kept current as releases arrive.

    Each batch updates the label table, then recounts the touched years from
    it; recounting (instead of adding deltas) keeps replays harmless.
    """
    work = work or work_dir(spark, "class_area_stream", root)
    labels, counts = f"{work}/labels", f"{work}/counts"

    def process(batch: DataFrame, batch_id: int) -> None:
        years = upsert_labels(batch, labels, f"{work}/staging/labels/{batch_id}")
        if not years:
            return
        current = spark.read.parquet(labels).filter(F.col("year").isin(years) & F.col("USDM").isNotNull())
        per_week = current.groupBy("time", "USDM").agg(F.count("*").alias("n_cells"))
        # A row without class for each year, or a year that lost its last class would keep its old counts.
        touched = spark.range(1).select(F.explode(F.array(*[F.lit(y) for y in years])).alias("y")) \
            .selectExpr("make_timestamp_ntz(y, 1, 1, 0, 0, 0) AS time", "CAST(NULL AS INT) AS USDM", "0L AS n_cells")
        _replace_years(per_week.unionByName(touched), counts, f"{work}/staging/counts/{batch_id}")

    run_available_now(file_stream(spark, table_path(root, "usdm_releases"), max_files), process,
                      f"{work}/checkpoint")
    out = spark.read.parquet(counts).where("USDM IS NOT NULL").select("time", "USDM", "n_cells")
    total = F.sum("n_cells").over(Window.partitionBy("time"))
    return out.withColumn("share", F.col("n_cells") / total)


# The schema is given to the reader: a table of alerts without any has no file to take it from.
ALERTS = ("time timestamp_ntz, lat double, lon double, release long, USDM int, previous_usdm int, "
          "previous_release long, issued_at timestamp, batch_id long")


def usdm_revision_stream(spark: SparkSession, root: str, work: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    """Alerts for releases that restate a past cell-week with a different class.

    The release history is kept per (year, batch); each batch evaluates
    its cell-weeks against the whole history and appends only alerts not
    yet written by another batch, under its own batch id, so a replayed
    batch rewrites the same alerts.
    """
    work = work or work_dir(spark, "revision_stream", root)
    history, alerts = f"{work}/history", f"{work}/alerts"
    cols = [*KEY, "release", "USDM", "issued_at"]

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*cols).dropDuplicates()
        years = _years(rows)
        if not years:
            return
        (rows.withColumn("year", F.year("time")).withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("year", "batch_id").parquet(history))
        hist = (spark.read.parquet(history).filter(F.col("year").isin(years)).select(*cols)
                .join(rows.select(*KEY).distinct(), KEY, "left_semi").dropDuplicates([*KEY, "release", "USDM"]))
        w = Window.partitionBy(*KEY).orderBy("release")
        prev = hist.withColumn("previous_usdm", F.lag("USDM").over(w)) \
            .withColumn("previous_release", F.lag("release").over(w))
        found = prev.filter(F.col("previous_release").isNotNull()
                            & ~F.col("USDM").eqNullSafe(F.col("previous_usdm")))
        found = found.select(*KEY, "release", F.col("USDM").cast("int").alias("USDM"),
                             F.col("previous_usdm").cast("int").alias("previous_usdm"),
                             "previous_release", "issued_at")
        if _exists(spark, alerts):
            seen = spark.read.schema(ALERTS).parquet(alerts).filter(F.col("batch_id") != batch_id) \
                .select(*KEY, "release")
            found = found.join(seen, [*KEY, "release"], "left_anti")
        (found.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(alerts))

    run_available_now(file_stream(spark, table_path(root, "usdm_releases"), max_files), process,
                      f"{work}/checkpoint")
    found = spark.read.schema(ALERTS).parquet(alerts) if _exists(spark, alerts) else spark.createDataFrame([], ALERTS)
    return found.drop("batch_id")


# ---------------------------------------------------------------- SPEI tiles


def upsert_tiles(batch: DataFrame, grid: str, quarantine: str, staging: str, batch_id: int) -> None:
    """Apply a batch of SPEI chunks to the wide monthly grid; malformed chunks are quarantined."""
    spark = batch.sparkSession
    parsed = parse_tiles(batch)
    (malformed_tiles(batch).select(*batch.columns)
     .withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(quarantine))
    long = flatten_tiles(parsed, SPEI_VARS)
    years = _years(long)
    if not years:
        return
    if _staged(spark, staging):
        _swap(spark, staging, grid, "year")
        return
    aggs = []
    for v in SPEI_VARS:
        aggs += [F.max((F.col("variable") == v).cast("int")).alias(f"{v}__cov"),
                 F.max(F.when(F.col("variable") == v, F.col("value"))).alias(f"{v}__new")]
    news = long.groupBy(*KEY).agg(*aggs)
    old = _read_years(spark, grid, years, [*KEY, *SPEI_VARS])
    if old is None:
        merged = news.select(*KEY, *[F.col(f"{v}__new").alias(v) for v in SPEI_VARS])
    else:
        joined = old.join(news, KEY, "full_outer")
        merged = joined.select(*KEY, *[
            F.when(F.col(f"{v}__cov") == 1, F.col(f"{v}__new")).otherwise(F.col(v)).alias(v)
            for v in SPEI_VARS])
    _replace_years(merged, grid, staging)


def spei_tiles_stream_ingest(spark: SparkSession, root: str, work: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """SPEI chunks upserted into the monthly grid as they arrive; returns the grid."""
    work = work or work_dir(spark, "spei_stream", root)
    grid, quarantine = f"{work}/grid", f"{work}/quarantine"

    def process(batch: DataFrame, batch_id: int) -> None:
        upsert_tiles(batch, grid, quarantine, f"{work}/staging/{batch_id}", batch_id)

    run_available_now(file_stream(spark, table_path(root, "spei_tiles"), max_files), process,
                      f"{work}/checkpoint")
    return spark.read.parquet(grid).select(*KEY, *SPEI_VARS)


# ---------------------------------------------------------------- observed percentiles

# Cells are grouped into buckets by hash; a refresh rewrites whole buckets.
OBS_CELL_BUCKETS = 64


def _cell_bucket() -> F.Column:
    return F.pmod(F.xxhash64(*[F.col(c) for c in CELL]), F.lit(OBS_CELL_BUCKETS)).cast("int")


def obs_percentiles_incremental(spark: SparkSession, root: str, work: str | None = None,
                                max_files: int | None = None) -> DataFrame:
    """Weekly observed percentiles kept current as months and label weeks arrive.

    Arrivals are recorded first: observed rows upsert a state grid
    partitioned by cell bucket, label weeks a set of target times.  A bucket
    is dirty when one of its cells got a row, and every bucket is dirty when
    the month axis or the label weeks change (brackets and ranks of all
    cells move).  A refresh then recomputes and rewrites dirty buckets only.
    """
    work = work or work_dir(spark, "obs_incremental", root)
    state, times, dirty, out = f"{work}/obs", f"{work}/times", f"{work}/dirty", f"{work}/percentiles"
    all_buckets = F.explode(F.sequence(F.lit(0), F.lit(OBS_CELL_BUCKETS - 1))).alias("bucket")

    def mark(df: DataFrame, stream: str, batch_id: int) -> None:
        (df.select("bucket").distinct().withColumn("mark", F.lit(f"{stream}-{batch_id}"))
         .write.mode("overwrite").parquet(f"{dirty}/{stream}-{batch_id}"))

    def on_obs(batch: DataFrame, batch_id: int) -> None:
        raw = batch.select(*KEY, "ens", *[nan_to_null(F.col(c).cast("double")).alias(c) for c in OBS_VARS])
        rows = raw.dropDuplicates([*KEY, *OBS_VARS]).withColumn("bucket", _cell_bucket())
        buckets = [r[0] for r in rows.select("bucket").distinct().collect()]
        if not buckets:
            return
        staging = f"{work}/staging/obs/{batch_id}"
        if _staged(spark, staging):
            _swap(spark, staging, state, "bucket")
            return
        new_months = rows.select("time").distinct()
        if _exists(spark, state):
            old = spark.read.parquet(state).filter(F.col("bucket").isin(buckets))
            known = spark.read.parquet(state).select("time").distinct()
            axis_moved = new_months.join(known, "time", "left_anti").limit(1).count() > 0
            merged = old.unionByName(rows).dropDuplicates([*KEY, *OBS_VARS])
        else:
            axis_moved, merged = True, rows
        # Marked before anything is stored: a batch that runs again must not miss its own changes.
        mark(spark.range(1).select(all_buckets) if axis_moved else rows, "obs", batch_id)
        merged.write.mode("overwrite").parquet(staging)
        _swap(spark, staging, state, "bucket")

    def on_labels(batch: DataFrame, batch_id: int) -> None:
        new = batch.select("time").distinct()
        if _exists(spark, times):
            new = new.join(spark.read.parquet(times), "time", "left_anti")
        new = new.persist()
        if new.limit(1).count() > 0:
            mark(spark.range(1).select(all_buckets), "labels", batch_id)
            new.write.mode("append").parquet(times)
        new.unpersist()

    run_available_now(file_stream(spark, table_path(root, "usdm_releases"), max_files), on_labels,
                      f"{work}/checkpoint/labels")
    run_available_now(file_stream(spark, table_path(root, "obs_grid"), max_files), on_obs,
                      f"{work}/checkpoint/obs")
    refresh_obs_percentiles(spark, work)
    return spark.read.parquet(out).select(*KEY, *OBS_VARS)


def refresh_obs_percentiles(spark: SparkSession, work: str) -> None:
    """Recompute the percentiles of dirty cell buckets not yet refreshed, and record them."""
    state, times, dirty, out = f"{work}/obs", f"{work}/times", f"{work}/dirty", f"{work}/percentiles"
    done = f"{work}/refreshed"
    if not (_exists(spark, dirty) and _exists(spark, state) and _exists(spark, times)):
        return
    marks = spark.read.parquet(f"{dirty}/*")
    if _exists(spark, done):
        marks = marks.join(spark.read.parquet(done), "mark", "left_anti")
    marks = marks.persist()
    buckets = [r[0] for r in marks.select("bucket").distinct().collect()]
    if buckets:
        obs = spark.read.parquet(state)
        month_axis = obs.select("time").distinct()
        # The same checks as the batch cleaning: one member, no conflicting rows.
        rows, weeks = obs.filter(F.col("bucket").isin(buckets)).drop("bucket"), spark.read.parquet(times)
        n_weekly = rows.count() * weeks.count() / month_axis.count()
        # Each bucket is cut into parts of its own, so that a task writes files for few buckets.
        parts = OBS_CELL_BUCKETS * max(1, math.ceil(n_weekly / inputs.ROWS_PER_PARTITION / len(buckets)))
        rows = rows.withColumn(CELL_ID, F.pmod(F.xxhash64(*[F.col(c) for c in CELL]), F.lit(parts))).repartition(parts, CELL_ID)
        cells, _ = clean_obs_grid(rows, OBS_VARS, [CELL_ID, *KEY])
        weekly = interpolate_time(cells, weeks, OBS_VARS, source_times=month_axis, unique_keys=True, by=[CELL_ID, *CELL])
        ranked = percentile_rank(mask_missing(weekly, OBS_VARS), OBS_VARS, [CELL_ID, *CELL]).drop(CELL_ID).withColumn("bucket", _cell_bucket())
        stage = f"{work}/staging/refresh-{abs(hash(tuple(sorted(buckets))))}"
        ranked.write.mode("overwrite").parquet(stage)
        (spark.read.parquet(stage).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(out))
    marks.select("mark").distinct().write.mode("append").parquet(done)
    marks.unpersist()
