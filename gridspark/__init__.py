"""gridspark: Spark jobs for gridded drought indicators and weekly drought classes.

The package turns monthly climate-indicator grids and weekly drought-class
releases into per-cell percentile features, ranks indicators by how much
information they carry about the class, trains class-balanced random forests,
and produces prediction grids and map-ready tables.  Every function takes and
returns DataFrames, so Catalyst plans each job as a whole.
"""

from gridspark.schema import CELL, KEY

__all__ = ["CELL", "KEY"]
