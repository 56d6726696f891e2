"""Comparing a Spark result with the same result computed by DuckDB."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["spei_tiles", "obs_grid", "usdm_releases", "ltd_grid", "indicator_catalog"]


def duck_result(sf_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with the tables of ``sf_dir`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _normal(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s) and isinstance(s.dropna().iloc[0] if s.notna().any() else None,
                                                         (list, np.ndarray)):
            out[c] = s.map(lambda v: None if v is None else tuple(None if x is None or (isinstance(x, float)
                                                                                       and math.isnan(x))
                                                                    else x for x in v))
    return out


def assert_frames_match(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-12) -> None:
    """Same columns, same multiset of rows; floats equal within a tolerance, NULL equal to NULL."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    g, w = _normal(got), _normal(want)
    keys = list(g.columns)
    g = g.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    w = w.sort_values(keys, na_position="last", kind="mergesort").reset_index(drop=True)
    for c in keys:
        a, b = g[c], w[c]
        if pd.api.types.is_float_dtype(a) or pd.api.types.is_float_dtype(b):
            av = pd.to_numeric(a, errors="coerce").to_numpy(dtype=float)
            bv = pd.to_numeric(b, errors="coerce").to_numpy(dtype=float)
            both_nan = np.isnan(av) & np.isnan(bv)
            close = np.isclose(av, bv, rtol=rel, atol=abs_tol) | both_nan
            assert close.all(), f"column {c}: {int((~close).sum())} values differ, e.g. " \
                                f"{av[~close][:3]} vs {bv[~close][:3]}"
        else:
            an = a.isna().to_numpy()
            bn = b.isna().to_numpy()
            assert (an == bn).all(), f"column {c}: NULLs differ"
            same = (a[~an].astype(str).to_numpy() == b[~bn].astype(str).to_numpy())
            assert same.all(), f"column {c}: {int((~same).sum())} values differ, e.g. " \
                               f"{a[~an][~same][:3].tolist()} vs {b[~bn][~same][:3].tolist()}"
