"""NetCDF classic files: parallel ingest into grid tiles, and tiles saved as files.

The files arrive as rows (path, content), from a table or from Spark's
``binaryFile`` reader, so any store works. Each task decodes its own files, one
at a time, into tiles: one variable at one time step over a block of cells.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridspark.sources.sinks import materialize

TILES = ("path string, variable string, time timestamp_ntz, lats array<double>, lons array<double>, "
         "cells array<double>, cut_short boolean")

# The format's number types by their code; all are stored with the high byte first.
NUMBERS = {1: "i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}


class Header:
    """Dimensions and variables of one file; reading past its end raises ``struct.error``."""

    def __init__(self, data: bytes):
        self.data, self.at = data, 4
        if data[:3] != b"CDF" or data[3:4] not in (b"\1", b"\2"):
            raise struct.error("not a NetCDF classic file")
        self.records = self._number()
        self.dims = self._items(lambda: (self._name(), self._number()))
        self._items(self._attribute)
        self.variables = dict(self._items(self._variable))
        self.record_bytes = sum(v["bytes"] for v in self.variables.values() if v["recorded"])

    def _number(self, kind: str = ">i") -> int:
        value, = struct.unpack_from(kind, self.data, self.at)
        self.at += struct.calcsize(kind)
        return value

    def _bytes(self, n: int) -> bytes:
        value, = struct.unpack_from(f"{n}s", self.data, self.at)
        self.at += n + -n % 4
        return value

    def _name(self) -> str:
        return self._bytes(self._number()).decode()

    def _items(self, read) -> list:
        self._number()  # the kind of list
        return [read() for _ in range(self._number())]

    def _attribute(self) -> tuple:
        name, kind = self._name(), np.dtype(NUMBERS[self._number()])
        raw = self._bytes(self._number() * kind.itemsize)
        return name, raw.decode() if kind.char == "S" else np.frombuffer(raw, kind)

    def _variable(self) -> tuple:
        name, dims = self._name(), [self.dims[self._number()] for _ in range(self._number())]
        attributes, kind, size = dict(self._items(self._attribute)), NUMBERS[self._number()], self._number()
        start = self._number(">i" if self.data[3] == 1 else ">q")
        return name, {"dims": [d[0] for d in dims], "shape": [d[1] for d in dims if d[1]], "kind": kind, "bytes": size,
                      "start": start, "recorded": bool(dims) and dims[0][1] == 0, "attributes": attributes}

    def values(self, name: str, record: int = 0) -> np.ndarray:
        """One record of a variable (all of it when it has no record dimension); its fill value becomes NaN."""
        v = self.variables[name]
        start = v["start"] + record * self.record_bytes * v["recorded"]
        count = int(np.prod(v["shape"], dtype=int))
        if start + count * np.dtype(v["kind"]).itemsize > len(self.data):
            raise struct.error(f"{name} is cut short")
        out = np.frombuffer(self.data, v["kind"], count, start).astype("float64")
        fill = v["attributes"].get("_FillValue")
        return out if fill is None else np.where(out == fill[0], np.nan, out)


    def steps(self) -> Iterator[np.datetime64]:
        """The times of the file, in the unit that its time variable declares; ends where the file was cut."""
        unit, start = self.variables["time"]["attributes"]["units"].split(" since ")
        size = {"days": 86_400_000_000, "hours": 3_600_000_000, "minutes": 60_000_000, "seconds": 1_000_000}[unit]
        start = np.datetime64(start.strip().replace(" ", "T"), "us")
        recorded = self.variables["time"]["recorded"]
        for values in (self.values("time", k) for k in range(self.records)) if recorded else [self.values("time")]:
            yield from (start + np.timedelta64(round(v * size), "us") for v in values)

    def step(self, name: str, k: int) -> np.ndarray:
        """The cells of a variable over (time, lat, lon) at its k-th time; no other time is decoded."""
        v = self.variables[name]
        if v["recorded"]:
            return self.values(name, k)
        size = int(np.prod(v["shape"][1:], dtype=int))
        one = {**v, "shape": [size], "start": v["start"] + k * size * np.dtype(v["kind"]).itemsize}
        self.variables = {**self.variables, "": one}
        return self.values("")


# What content that is no such file, or lacks the expected axes, makes the decoder raise.
UNREADABLE = (struct.error, KeyError, IndexError, ValueError, TypeError, OverflowError, MemoryError)


def cells_at(data: bytes | None, time: np.datetime64, variables: list[str]) -> tuple[dict | None, str | None]:
    """One time of a file: lats, lons and the chosen variables, and what stands in the way of it.

    Both are None for a file without that time. A missing variable is None.
    A file that was cut short counts if it still holds all values of that time.
    """
    try:
        file, found = Header(data or b""), None
        lats, lons = file.values("lat"), file.values("lon")
        known = [n for n in variables if file.variables.get(n, {}).get("dims") == ["time", "lat", "lon"]]
    except UNREADABLE:
        return None, "unreadable"
    try:
        found = next((k for k, t in enumerate(file.steps()) if t == time), None)
        if found is None:
            return None, None
        return {"lats": lats, "lons": lons, **{n: file.step(n, found) if n in known else None for n in variables}}, None
    except struct.error:
        return None, "cut short"
    except UNREADABLE:
        return None, "unreadable"


def read_time(files: DataFrame, time: str, variables: list[str]) -> tuple[DataFrame, DataFrame]:
    """(grid, problems): one time of all array files, without decoding the others.

    ``files`` has file_id, path and content. The grid has a row for every cell
    of the files that hold ``time``, NULL where a value is missing; of files
    with the same cell the greatest file_id counts. ``problems`` lists the
    files that can't be read or whose missing bytes may hold that time.
    """
    kinds = {"file_id": pa.int64(), "path": pa.string(), "problem": pa.string(), **{n: pa.list_(pa.float64()) for n in ("lats", "lons", *variables)}}
    wanted = np.datetime64(time, "us")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, path, content in zip(batch["file_id"], batch["path"], batch["content"]):
                cells, problem = cells_at(content.as_py(), wanted, variables)
                if cells or problem:
                    row = {"file_id": number.as_py(), "path": path.as_py(), "problem": problem, **(cells or {})}
                    yield pa.RecordBatch.from_arrays([pa.array([row.get(n)], kind) for n, kind in kinds.items()], list(kinds))
    lists = ", ".join(f"`{n}` array<double>" for n in ("lats", "lons", *variables))
    found = materialize(files.select("file_id", "path", "content").mapInArrow(run, f"file_id long, path string, problem string, {lists}"), "array_files_time")
    row, column = F.col("pos") / F.size("lons"), F.col("pos") % F.size("lons")
    cells = found.where("problem IS NULL").select("*", F.explode(F.sequence(F.lit(0), F.size("lats") * F.size("lons") - 1)).alias("pos"))
    values = F.struct(*[F.nanvl(F.get(n, F.col("pos")), F.lit(None)).alias(n) for n in variables])
    cells = cells.select("file_id", F.get("lats", F.floor(row).cast("int")).alias("lat"), F.get("lons", column).alias("lon"), values.alias("v"))
    grid = cells.groupBy("lat", "lon").agg(F.max_by("v", "file_id").alias("v"))
    return grid.select(F.to_timestamp_ntz(F.lit(time)).alias("time"), "lat", "lon", "v.*"), found.where("problem IS NOT NULL").select("file_id", "path", "problem")


def decode_netcdf(data: bytes | None) -> Iterator[tuple]:
    """(variable, time, lats, lons, cells, cut_short) of each variable over (time, lat, lon).

    Of a file that was cut short, the values before the cut are kept; a last
    row without a variable then marks the file.
    """
    try:
        file = Header(data or b"")
        lats, lons = file.values("lat"), file.values("lon")
        names = [n for n, v in file.variables.items() if v["dims"] == ["time", "lat", "lon"]]
        for k, time in enumerate(file.steps()):
            for name in names:
                yield name, time, lats, lons, file.step(name, k), False
    except UNREADABLE:
        yield None, None, None, None, None, True


def ingest_arrays(files: DataFrame) -> DataFrame:
    """Tiles of all ``files`` (columns path and content).

    Cells are row-major: element ``i * len(lons) + j`` lies at ``lats[i]``,
    ``lons[j]``; missing values are NaN. A file that is null, empty, cut short,
    without these axes or no NetCDF classic file adds one row with ``cut_short`` set and no cells.
    """
    kinds = [pa.string(), pa.string(), pa.timestamp("us"), *[pa.list_(pa.float64())] * 3, pa.bool_()]
    names = [c.split()[0] for c in TILES.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows = [(path.as_py(), *tile) for tile in decode_netcdf(content.as_py())]
                yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)

    return files.select("path", "content").mapInArrow(run, TILES)


def encode_netcdf(variable: str, time: np.datetime64, lats: np.ndarray, lons: np.ndarray, cells: np.ndarray) -> bytes:
    """A NetCDF classic file with one variable at one time; missing cells are NaN.

    ``time`` is the record dimension, of length 1, as in the files that
    :func:`decode_netcdf` reads, so further times could be appended.
    """
    def text(value: str) -> bytes:
        raw = value.encode()
        return struct.pack(">i", len(raw)) + raw + b"\0" * (-len(raw) % 4)

    def attributes(values: dict[str, str]) -> bytes:
        return struct.pack(">ii", 12 if values else 0, len(values)) + b"".join(text(k) + struct.pack(">i", 2) + text(v) for k, v in values.items())
    days = np.array([(np.datetime64(time, "us") - np.datetime64("1900-01-01", "us")) / np.timedelta64(1, "D")])
    dims = [("time", 0), ("lat", len(lats)), ("lon", len(lons))]
    # Name, dimensions, attributes, the format's number for the kind, values; those over time come last.
    stored = [("lat", [1], {"units": "degrees_north"}, 6, np.asarray(lats, ">f8")), ("lon", [2], {"units": "degrees_east"}, 6, np.asarray(lons, ">f8")),
              ("time", [0], {"units": "days since 1900-01-01"}, 6, days.astype(">f8")), (variable, [0, 1, 2], {}, 5, np.asarray(cells, ">f4"))]

    def header(starts: list[int]) -> bytes:
        out = b"CDF\2" + struct.pack(">iii", 1, 10, len(dims)) + b"".join(text(n) + struct.pack(">i", size) for n, size in dims)
        out += attributes({}) + struct.pack(">ii", 11, len(stored))
        for (name, over, notes, kind, values), start in zip(stored, starts):
            out += text(name) + struct.pack(f">{len(over) + 1}i", len(over), *over) + attributes(notes) + struct.pack(">iiq", kind, values.nbytes, start)
        return out
    first = len(header([0] * len(stored)))
    return header([first + sum(v[4].nbytes for v in stored[:k]) for k in range(len(stored))]) + b"".join(v[4].tobytes() for v in stored)


def write_array_files(tiles: DataFrame, folder: str) -> DataFrame:
    """Save each tile as a file in ``folder`` and return the files: time, name, n_valid and content.

    ``tiles`` has variable, time, lats, lons and cells, one row a file. A file
    is written under a name of its own and then moved to its place, so a task
    that runs again, or a later run, replaces it whole. Files of times that
    ``tiles`` lacks stay. ``folder`` may lie in any store that Arrow's file
    systems reach from the executors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, place = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(place)
        for batch in batches:
            for row in batch.to_pylist():
                cells = np.array([np.nan if x is None else x for x in row["cells"]], float)
                name = f"{row['variable']}_{row['time']:%Y-%m-%d}.nc"
                part = f"{place}/.{name}-{uuid.uuid4().hex}"
                with store.open_output_stream(part) as out:
                    out.write(encode_netcdf(row["variable"], np.datetime64(row["time"]), row["lats"], row["lons"], cells))
                store.move(part, f"{place}/{name}")
                yield pa.RecordBatch.from_arrays([pa.array([row["time"]], pa.timestamp("us")), pa.array([name]), pa.array([int(np.isfinite(cells).sum())])], ["time", "name", "n_valid"])
    listed = materialize(tiles.select("variable", "time", "lats", "lons", "cells").mapInArrow(run, "time timestamp_ntz, name string, n_valid long"), "array_file_names")
    files = tiles.sparkSession.read.format("binaryFile").option("pathGlobFilter", "*.nc").load(folder)
    return listed.join(files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content"), "name").select("time", "name", "n_valid", "content")
