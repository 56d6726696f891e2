"""Array files decoded into tiles."""

import numpy as np

from gridspark.plans import grids
from gridspark.sources.arrays import Header, cells_at, decode_netcdf, encode_netcdf, ingest_arrays, read_time
from gridspark.sources.tables import read_table


def test_array_files_become_tiles(spark, data_root):
    root = f"{data_root}/sf0.001"
    rows = grids.array_file_tiles(spark, root).collect()
    files = read_table(spark, root, "array_files").count()
    whole = {r.path for r in rows} - {r.path for r in rows if r.cut_short}
    tiles = [r for r in rows if r.path in whole]
    assert 0 < len(whole) < files and len(tiles) == len(whole) * 12 * 2
    assert {r.variable for r in tiles} == {"SPI3", "SRI1"}
    assert all(r.time.day == 1 and str(r.time.year) in r.path and len(r.cells) == len(r.lats) * len(r.lons) for r in tiles)
    cells = np.concatenate([r.cells for r in tiles])
    assert np.nanmin(cells) > -100 and np.isfinite(cells).any()


def test_values_and_cuts(spark, data_root):
    first = read_table(spark, f"{data_root}/sf0.001", "array_files").where("path like '%/1999/%'").first()
    # Cut and foreign files are made up for the test.
    data = [("whole", first.content), ("cut", first.content[:-40]), ("stub", first.content[:50]), ("text", b"no array"), ("none", None)]
    rows = ingest_arrays(spark.createDataFrame(data, "path string, content binary")).collect()
    count = {p: (sum(r.path == p and not r.cut_short for r in rows), sum(r.path == p and r.cut_short for r in rows)) for p, _ in data}
    assert count["whole"] == (24, 0) and 0 < count["cut"][0] < 24 and count["cut"][1] == 1
    assert count["stub"] == count["text"] == count["none"] == (0, 1)
    # The last values of a file are December's of its last variable.
    tile = next(r for r in rows if r.path == "whole" and r.variable == "SRI1" and r.time.month == 12)
    stored = np.frombuffer(first.content[-4 * len(tile.cells):], ">f4").astype(float)
    assert np.array_equal(tile.cells, np.where(stored == -999, np.nan, stored), equal_nan=True)
    assert tile.lats == sorted(tile.lats, reverse=True) and tile.lons == sorted(tile.lons)


def test_one_month_needs_only_its_own_bytes(spark, data_root):
    files = read_table(spark, f"{data_root}/sf0.001", "array_files").where("path like '%/2017/%'").collect()
    whole = next(f.content for f in files if cells_at(f.content, np.datetime64("2017-12-01"), ["SPI3"])[0])
    file = Header(whole)
    end = min(v["start"] for v in file.variables.values() if v["recorded"]) + 8 * file.record_bytes
    august, july = np.datetime64("2017-08-01"), np.datetime64("2017-07-01")
    # The same file with all later months cut off, and one byte shorter.
    kept, _ = cells_at(whole[:end], august, ["SPI3", "SRI1", "absent"])
    want = {r[0]: r[4] for r in decode_netcdf(whole) if r[1] == august}
    assert np.array_equal(kept["SPI3"], want["SPI3"], equal_nan=True) and np.array_equal(kept["SRI1"], want["SRI1"], equal_nan=True) and kept["absent"] is None
    assert cells_at(whole[:end - 1], august, ["SPI3", "SRI1"]) == (None, "cut short") and cells_at(whole[:end - 1], july, ["SRI1"])[1] is None
    assert cells_at(whole, np.datetime64("2016-08-01"), ["SPI3"]) == (None, None)


def test_the_latest_file_counts_and_bad_ones_are_listed(spark):
    # Files made up for the test: two of one cell, one with other axes, and no file at all.
    made = [encode_netcdf("SPI3", np.datetime64("2017-08-01"), [1.0, 2.0], [5.0], [v, np.nan]) for v in (0.5, 1.5)]
    other = made[0].replace(b"lat", b"row")
    data = [(7, "a", made[1]), (3, "b", made[0]), (9, "c", other), (10, "d", b"CDF\1 nothing"), (11, "e", None)]
    grid, problems = read_time(spark.createDataFrame(data, "file_id long, path string, content binary"), "2017-08-01", ["SPI3", "SRI1"])
    assert sorted((r.lat, r.lon, r.SPI3, r.SRI1) for r in grid.collect()) == [(1.0, 5.0, 1.5, None), (2.0, 5.0, None, None)]
    assert sorted(r.file_id for r in problems.collect()) == [9, 10, 11]
    assert [r.cut_short for r in ingest_arrays(spark.createDataFrame([("c", other)], "path string, content binary")).collect()] == [True]


def test_registered_month_equals_the_tiles(spark, data_root):
    root = f"{data_root}/sf0.001"
    got = {(r.lat, r.lon): (r.SPI3, r.SRI1) for r in grids.array_files_month(spark, root).collect()}
    tiles = [r for r in grids.array_file_tiles(spark, root).where("time = timestamp_ntz'2017-08-01'").collect()]
    want = {}
    for t in tiles:
        for (i, lat), (j, lon) in ((a, b) for a in enumerate(t.lats) for b in enumerate(t.lons)):
            x = t.cells[i * len(t.lons) + j]
            want.setdefault((lat, lon), {})[t.variable] = None if np.isnan(x) else x
    want = {k: (v["SPI3"], v["SRI1"]) for k, v in want.items() if len(v) == 2}
    assert want and got == want
