"""Streaming jobs: a feed that arrives in pieces, is stopped and restarted,
and re-sends rows ends in the same tables as the batch jobs."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from frames import assert_frames_match
from gridspark.plans import grids, streams


def _feed(spark, rows, folder, n_files):
    """Write ``rows`` as ``n_files`` files, in the order given by a ``__part`` column."""
    os.makedirs(folder, exist_ok=True)
    for i in range(n_files):
        (rows.filter(F.col("__part") == i).drop("__part").coalesce(1)
         .write.mode("append").parquet(folder))


def _split_releases(spark, data_root, n):
    """The release feed cut into ``n`` pieces in delivery order (a release may span two pieces)."""
    rel = spark.read.parquet(f"{data_root}/sf0.001/usdm_releases.parquet")
    piece = F.ntile(n).over(Window.orderBy("issued_at", "release", "time", "lat", "lon")) - 1
    return rel.withColumn("__part", piece.cast("int")), rel


def test_tile_stream_in_any_order_with_resent_chunks(spark, data_root, scratch_dir):
    tiles = spark.read.parquet(f"{data_root}/sf0.001/spei_tiles.parquet")
    parts = tiles.withColumn("__part", (F.abs(F.hash("variable", "time", "lats")) % 3).cast("int"))
    root = f"{scratch_dir}/feed"
    src = f"{root}/spei_tiles.parquet"
    _feed(spark, parts.filter("__part = 2"), src, 3)
    work = f"{scratch_dir}/work"
    streams.spei_tiles_stream_ingest(spark, root, work=work, max_files=1)
    _feed(spark, parts.filter("__part < 2"), src, 2)
    _feed(spark, parts.filter("__part = 2"), src, 3)
    got = streams.spei_tiles_stream_ingest(spark, root, work=work, max_files=1)
    want = grids.spei_grid_from_tiles(spark, f"{data_root}/sf0.001")
    assert_frames_match(got.toPandas(), want.toPandas())


def test_only_malformed_chunks_are_quarantined(spark, scratch_dir):
    # Chunks made up for the test; the second one lacks a value.
    rows = [("SPEI3", "1", "1,2", "0.5,1.5"), ("SPEI3", "2", "1,2", "0.5")]
    batch = spark.createDataFrame(rows, "variable string, lats string, lons string, cells string") \
        .selectExpr("variable", "TIMESTAMP_NTZ'2001-01-01' AS time", "lats", "lons", "cells")
    streams.upsert_tiles(batch, f"{scratch_dir}/grid", f"{scratch_dir}/bad", f"{scratch_dir}/staging", 0)
    assert [r.lats for r in spark.read.parquet(f"{scratch_dir}/bad").collect()] == ["2"]
    assert spark.read.parquet(f"{scratch_dir}/grid").count() == 2


def test_a_batch_stopped_during_the_swap_is_completed(spark, scratch_dir):
    labels = spark.sql("""SELECT TIMESTAMP_NTZ'2001-01-02' AS time, CAST(id AS DOUBLE) AS lat, 0D AS lon, 1 AS USDM,
        20010104L AS release, TIMESTAMP'2001-01-04' AS issued_at FROM range(3)""")
    table = f"{scratch_dir}/labels"
    streams.upsert_labels(labels, table, f"{scratch_dir}/staging/0")
    later = labels.filter("lat = 0").withColumn("release", F.lit(20010111))
    streams.upsert_labels(later, table, f"{scratch_dir}/staging/1")
    # What a swap cut short leaves: the year's old rows gone, the new ones not there yet.
    spark.read.parquet(table).limit(0).withColumn("year", F.lit(1999)).write.mode("overwrite").partitionBy("year").parquet(table)
    streams.upsert_labels(later, table, f"{scratch_dir}/staging/1")
    assert spark.read.parquet(table).count() == 3


def _release(spark, folder, number, rows):
    """Deliver one release, made up for the test, as a file of the feed."""
    rows = [(dt.datetime.fromisoformat(day), float(lat), 0.5, c, number, dt.datetime.strptime(str(number), "%Y%m%d")) for day, lat, c in rows]
    (spark.createDataFrame(rows, "time timestamp_ntz, lat double, lon double, USDM int, release long, issued_at timestamp")
     .coalesce(1).write.mode("append").parquet(f"{folder}/usdm_releases.parquet"))


def test_releases_without_revisions_come_first(spark, scratch_dir):
    _release(spark, scratch_dir, 20010104, [("2001-01-02", 1, 2), ("2001-01-02", 2, None)])
    work = f"{scratch_dir}/work"
    assert streams.usdm_revision_stream(spark, scratch_dir, work=work).count() == 0
    _release(spark, scratch_dir, 20010111, [("2001-01-09", 1, 2)])
    assert streams.usdm_revision_stream(spark, scratch_dir, work=work).count() == 0
    _release(spark, scratch_dir, 20010118, [("2001-01-02", 1, 3), ("2001-01-02", 2, 0), ("2001-01-09", 1, 2)])
    got = streams.usdm_revision_stream(spark, scratch_dir, work=work).collect()
    assert sorted((r.lat, r.USDM, r.previous_usdm, r.previous_release) for r in got) == [(1.0, 3, 2, 20010104), (2.0, 0, None, 20010104)]


def test_a_year_that_loses_its_last_class_loses_its_counts(spark, scratch_dir):
    _release(spark, scratch_dir, 20010104, [("2001-01-02", 1, 2), ("2000-12-26", 1, 1)])
    work = f"{scratch_dir}/work"
    assert streams.usdm_weekly_class_area_stream(spark, scratch_dir, work=work).count() == 2
    _release(spark, scratch_dir, 20010111, [("2001-01-02", 1, None)])
    assert [r.USDM for r in streams.usdm_weekly_class_area_stream(spark, scratch_dir, work=work).collect()] == [1]
