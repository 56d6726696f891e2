"""DuckDB SQL that states what the exact jobs return, used to test them.

Every statement runs over the stored tables, registered as views under
their table names.  Shared steps (the label merge, the flattened SPEI grid,
the cleaned observed grid, interpolation and percentile ranking) are
written once as common table expressions and composed into each job's
statement below.
"""

from __future__ import annotations

SPEI = ["SPEI3", "SPEI6", "SPEI9", "SPEI12", "SPEI24"]
OBS = ["SPI6", "SPI9", "SPI12", "SPI24", "SMP1", "SMP3", "SMP6", "SMP9", "SMP12",
       "SRI3", "SRI6", "SRI9", "SRI12"]
ALL = SPEI + OBS
USDM_MODEL = ["SPEI9", "SPEI12", "SMP3", "SPEI6", "SPI12", "SPI9", "SMP6", "SRI6", "SMP1",
              "SPI6", "SRI9", "SRI3", "SPEI3", "SMP9", "SPEI24", "SRI12", "SPI24"]
LTD_MODEL = ["SPEI12", "SPEI24", "SMP9", "SRI12", "SMP6", "SMP12", "SPI12", "SPEI9", "SRI9"]


def _cols(names, fmt="{c}"):
    return ", ".join(fmt.format(c=c) for c in names)


# The current label of every cell-week: the row of its greatest release.
CURRENT_LABELS_CTE = """
cur AS (
  SELECT time, lat, lon, CAST(USDM AS INTEGER) AS USDM, release, issued_at FROM (
    SELECT *, row_number() OVER (PARTITION BY time, lat, lon ORDER BY release DESC) AS rn
    FROM (SELECT DISTINCT time, lat, lon, USDM, release, issued_at FROM usdm_releases))
  WHERE rn = 1)"""

# The SPEI tiles flattened to a wide monthly grid.
SPEI_GRID_CTE = f"""
tiles AS (
  SELECT DISTINCT variable, time, string_split(lats, ',') AS la, string_split(lons, ',') AS lo,
         string_split(cells, ',') AS ce
  FROM spei_tiles WHERE variable IN ({_cols(SPEI, "'{c}'")})),
tile_values AS (
  SELECT variable, time, la, lo, unnest(ce) AS v, unnest(range(0, len(ce))) AS pos
  FROM tiles WHERE len(ce) = len(la) * len(lo)),
spei_long AS (
  SELECT variable, time, TRY_CAST(la[pos // len(lo) + 1] AS DOUBLE) AS lat,
         TRY_CAST(lo[pos % len(lo) + 1] AS DOUBLE) AS lon,
         CASE WHEN isfinite(TRY_CAST(v AS DOUBLE)) OR isinf(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS value
  FROM tile_values),
spei AS (
  SELECT time, lat, lon, {_cols(SPEI, "max(value) FILTER (WHERE variable = '{c}') AS {c}")}
  FROM spei_long GROUP BY time, lat, lon)"""

# The observed grid: one row per key, NaN as NULL, -999 kept.
OBS_CLEAN_CTE = f"""
obs AS (
  SELECT DISTINCT time, lat, lon,
         {_cols(OBS, "CASE WHEN isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS {c}")}
  FROM obs_grid)"""

# The long-term class grid with an integer class.
LTD_CLEAN_CTE = """
ltd AS (
  SELECT DISTINCT time, lat, lon,
         CASE WHEN isfinite(LTD) THEN CAST(LTD AS INTEGER) END AS LTD FROM ltd_grid)"""


def interpolation_cte(name: str, source: str, targets: str, cols: list[str]) -> str:
    """Linear interpolation of ``source`` per cell onto the distinct times of ``targets``."""
    values = ", ".join(
        f"(vb.{c} - va.{c}) / CAST(date_diff('day', g.a, g.b) AS DOUBLE) "
        f"* CAST(date_diff('day', g.a, g.t) AS DOUBLE) + va.{c} AS {c}" for c in cols)
    return f"""
{name}_axis AS (
  SELECT s, lead(s) OVER (ORDER BY s) AS nxt, row_number() OVER (ORDER BY s) AS rn
  FROM (SELECT DISTINCT time AS s FROM {source})),
{name}_brackets AS (
  SELECT t, s AS a, nxt AS b FROM (SELECT DISTINCT time AS t FROM {targets}) tg
  LEFT JOIN {name}_axis ON (t > s OR (t = s AND rn = 1)) AND t <= nxt),
{name}_grid AS (
  SELECT c.lat, c.lon, br.t, br.a, br.b
  FROM (SELECT DISTINCT lat, lon FROM {source}) c CROSS JOIN {name}_brackets br),
{name} AS (
  SELECT g.t AS time, g.lat, g.lon, {values}
  FROM {name}_grid g
  LEFT JOIN {source} va ON va.time = g.a AND va.lat = g.lat AND va.lon = g.lon
  LEFT JOIN {source} vb ON vb.time = g.b AND vb.lat = g.lat AND vb.lon = g.lon)"""


def masked_cte(name: str, source: str, cols: list[str]) -> str:
    """Values equal to -999 made NULL."""
    return f"""
{name} AS (
  SELECT time, lat, lon, {_cols(cols, "CASE WHEN {c} = -999 THEN NULL ELSE {c} END AS {c}")}
  FROM {source})"""


def percentile_cte(name: str, source: str, cols: list[str]) -> str:
    """Average-rank percentile of every column within its cell."""
    ranks = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL ELSE CAST(rank() OVER (PARTITION BY lat, lon ORDER BY {c} NULLS LAST) "
        f"+ count({c}) OVER (PARTITION BY lat, lon ORDER BY {c} NULLS LAST) AS DOUBLE) "
        f"/ (CAST(count({c}) OVER (PARTITION BY lat, lon) AS DOUBLE) * 2.0) END AS {c}" for c in cols)
    return f"""
{name} AS (SELECT time, lat, lon, {ranks} FROM {source})"""


def _with(*ctes: str) -> str:
    return "WITH " + ",".join(ctes) + "\n"


WEEKLY_PCT_CTES = [
    SPEI_GRID_CTE, OBS_CLEAN_CTE,
    interpolation_cte("spei_w", "spei", "usdm_releases", SPEI),
    interpolation_cte("obs_w", "obs", "usdm_releases", OBS),
    masked_cte("spei_wm", "spei_w", SPEI), masked_cte("obs_wm", "obs_w", OBS),
    percentile_cte("spei_p", "spei_wm", SPEI), percentile_cte("obs_p", "obs_wm", OBS),
]

LTD_PCT_CTES = [
    SPEI_GRID_CTE, OBS_CLEAN_CTE, LTD_CLEAN_CTE,
    interpolation_cte("spei_l", "spei", "ltd_grid", SPEI),
    interpolation_cte("obs_l", "obs", "ltd_grid", OBS),
    masked_cte("spei_lm", "spei_l", SPEI), masked_cte("obs_lm", "obs_l", OBS),
    percentile_cte("spei_lp", "spei_lm", SPEI), percentile_cte("obs_lp", "obs_lm", OBS),
]

FEATURES_CTE = f"""
feats AS (
  SELECT s.time, s.lat, s.lon, cur.USDM, ltd.LTD, {_cols(SPEI, "s.{c}")}, {_cols(OBS, "o.{c}")}
  FROM spei_p s JOIN obs_p o USING (time, lat, lon) JOIN ltd USING (time, lat, lon)
  JOIN cur USING (time, lat, lon))"""

TRAINING_CTE = f"""
train AS (
  SELECT time, lat, lon, CAST(epoch(time) AS DOUBLE) AS time_s, USDM, {_cols(USDM_MODEL)}, LTD
  FROM feats WHERE USDM IS NOT NULL AND LTD IS NOT NULL AND {_cols(USDM_MODEL, "{c} IS NOT NULL").replace(", ", " AND ")})"""

RANKING_CTE = f"""
rk_rows AS (
  SELECT s.time, s.lat, s.lon, CASE WHEN cur.USDM = -1 THEN 5 ELSE cur.USDM END AS USDM,
         {_cols(SPEI, "s.{c}")}, {_cols(OBS, "o.{c}")}
  FROM spei_p s JOIN obs_p o USING (time, lat, lon) JOIN cur USING (time, lat, lon)
  WHERE cur.USDM IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in ALL)}),
rk_bounds AS (SELECT {_cols(ALL, "min({c}) AS lo_{c}, max({c}) AS hi_{c}")} FROM rk_rows),
rk AS (
  SELECT time, lat, lon, CAST(USDM AS INTEGER) AS USDM,
         {_cols(ALL, "CASE WHEN hi_{c} = lo_{c} THEN 0.0 ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}")}
  FROM rk_rows CROSS JOIN rk_bounds)"""


USDM_CURRENT_LABELS = _with(CURRENT_LABELS_CTE) + "SELECT * FROM cur"

USDM_FIRST_ISSUE_LABELS = """
SELECT time, lat, lon, CAST(USDM AS INTEGER) AS USDM, release FROM (
  SELECT *, row_number() OVER (PARTITION BY time, lat, lon ORDER BY release) AS rn
  FROM (SELECT DISTINCT time, lat, lon, USDM, release FROM usdm_releases))
WHERE rn = 1"""

USDM_LABELS_AS_OF_RELEASE = _with(CURRENT_LABELS_CTE) + "SELECT time, lat, lon, USDM, release FROM cur"

USDM_REVISION_LOG = """
WITH d AS (SELECT DISTINCT time, lat, lon, USDM, release, issued_at FROM usdm_releases),
o AS (
  SELECT *, row_number() OVER (PARTITION BY time, lat, lon ORDER BY release) AS r_first,
            row_number() OVER (PARTITION BY time, lat, lon ORDER BY release DESC) AS r_last,
            count(DISTINCT release) OVER (PARTITION BY time, lat, lon) AS n_rel
  FROM d),
f AS (SELECT time, lat, lon, USDM AS first_usdm FROM o WHERE r_first = 1),
l AS (SELECT time, lat, lon, USDM AS current_usdm, n_rel, issued_at FROM o WHERE r_last = 1 AND n_rel >= 2)
SELECT l.time, l.lat, l.lon, CAST(first_usdm AS INTEGER) AS first_usdm,
       CAST(current_usdm AS INTEGER) AS current_usdm, CAST(n_rel AS INTEGER) AS n_releases,
       first_usdm IS DISTINCT FROM current_usdm AS changed, issued_at AS last_issued_at,
       CAST(date_diff('day', CAST(l.time AS DATE), CAST(timezone('UTC', issued_at) AS DATE)) AS INTEGER)
         AS lateness_days
FROM l JOIN f USING (time, lat, lon)"""

USDM_RELEASE_SUMMARY = """
WITH d AS (SELECT time, lat, lon, USDM, release, issued_at, count(*) AS copies
           FROM usdm_releases GROUP BY ALL),
firsts AS (SELECT time, lat, lon, min(release) AS first_release FROM d GROUP BY ALL)
SELECT release, min(issued_at) AS issued_at, sum(copies) AS n_rows, count(*) AS n_distinct,
       sum(copies) - count(*) AS n_repeated, CAST(count(DISTINCT time) AS INTEGER) AS n_weeks,
       min(time) AS first_week, max(time) AS last_week,
       count(*) FILTER (WHERE release > first_release) AS n_restated,
       count(*) FILTER (WHERE USDM IS NULL) AS n_null
FROM d JOIN firsts USING (time, lat, lon) GROUP BY release"""

USDM_RELEASE_LATENESS = """
WITH d AS (SELECT DISTINCT * FROM usdm_releases),
x AS (SELECT time, epoch(issued_at) - epoch(time) AS delay FROM d)
SELECT time, count(*) FILTER (WHERE delay <= 7 * 86400) AS on_time,
       count(*) FILTER (WHERE delay > 7 * 86400) AS late,
       CAST(floor(max(delay) / 86400.0) AS INTEGER) AS max_delay_days
FROM x GROUP BY time"""

WEEKLY_DROUGHT_AREA_SHARE = _with(CURRENT_LABELS_CTE) + """
SELECT time, USDM, count(*) AS n_cells,
       count(*) / sum(count(*)) OVER (PARTITION BY time) AS share
FROM cur WHERE USDM IS NOT NULL GROUP BY time, USDM"""

CELL_CLASS_HISTORY = _with(CURRENT_LABELS_CTE) + """
SELECT lat, lon, CAST(count(*) AS INTEGER) AS n_weeks,
       CAST(count(*) FILTER (WHERE USDM = -1) AS INTEGER) AS n_none,
       CAST(count(*) FILTER (WHERE USDM = 0) AS INTEGER) AS n_d0,
       CAST(count(*) FILTER (WHERE USDM = 1) AS INTEGER) AS n_d1,
       CAST(count(*) FILTER (WHERE USDM = 2) AS INTEGER) AS n_d2,
       CAST(count(*) FILTER (WHERE USDM = 3) AS INTEGER) AS n_d3,
       CAST(count(*) FILTER (WHERE USDM = 4) AS INTEGER) AS n_d4,
       count(*) FILTER (WHERE USDM >= 1) / count(*) AS drought_share
FROM cur WHERE USDM IS NOT NULL GROUP BY lat, lon"""

CELL_LONGEST_DROUGHT_SPELL = _with(CURRENT_LABELS_CTE) + """,
ax AS (SELECT time, row_number() OVER (ORDER BY time) AS p FROM (SELECT DISTINCT time FROM usdm_releases)),
dry AS (SELECT cur.lat, cur.lon, cur.time, ax.p FROM cur JOIN ax USING (time) WHERE USDM >= 1),
isl AS (SELECT *, p - row_number() OVER (PARTITION BY lat, lon ORDER BY p) AS g FROM dry),
sp AS (SELECT lat, lon, g, count(*) AS weeks, min(time) AS start_week, max(time) AS end_week
       FROM isl GROUP BY lat, lon, g),
best AS (SELECT *, row_number() OVER (PARTITION BY lat, lon ORDER BY weeks DESC, start_week) AS r,
                count(*) OVER (PARTITION BY lat, lon) AS n_spells FROM sp)
SELECT lat, lon, CAST(weeks AS INTEGER) AS weeks, start_week, end_week, CAST(n_spells AS INTEGER) AS n_spells
FROM best WHERE r = 1"""

USDM_WEEK_OVER_WEEK_CHANGES = _with(CURRENT_LABELS_CTE) + """,
ax AS (SELECT time, row_number() OVER (ORDER BY time) AS p FROM (SELECT DISTINCT time FROM usdm_releases)),
lab AS (SELECT cur.*, ax.p FROM cur JOIN ax USING (time) WHERE USDM IS NOT NULL),
pairs AS (SELECT c.time, c.USDM - q.USDM AS d FROM lab c JOIN lab q
          ON q.lat = c.lat AND q.lon = c.lon AND q.p = c.p - 1),
agg AS (SELECT time, count(*) FILTER (WHERE d > 0) AS worse, count(*) FILTER (WHERE d < 0) AS better,
               count(*) FILTER (WHERE d = 0) AS same, count(*) FILTER (WHERE d >= 2) AS degraded_2plus
        FROM pairs GROUP BY time)
SELECT ax.time, coalesce(worse, 0) AS worse, coalesce(better, 0) AS better, coalesce(same, 0) AS same,
       coalesce(degraded_2plus, 0) AS degraded_2plus
FROM ax LEFT JOIN agg USING (time) WHERE ax.p > 1"""

USDM_LTD_CROSSTAB = _with(CURRENT_LABELS_CTE, LTD_CLEAN_CTE) + """
SELECT USDM, LTD, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY USDM) AS share_of_usdm
FROM cur JOIN ltd USING (time, lat, lon)
WHERE USDM IS NOT NULL AND LTD IS NOT NULL GROUP BY USDM, LTD"""

_CATEGORY = ("CASE WHEN {c} BETWEEN 0 AND 4 THEN ['D0', 'D1', 'D2', 'D3', 'D4'][{c} + 1] END")
_COLOR = ("CASE WHEN {c} IS NULL THEN NULL WHEN {c} BETWEEN 0 AND 4 THEN "
          "['#FFFFB2', '#FECC5C', '#FD8D3C', '#F03B20', '#BD0026'][{c} + 1] ELSE '#E1E1E1' END")

USDM_CLASS_STYLE = _with(CURRENT_LABELS_CTE) + f"""
SELECT USDM, {_CATEGORY.format(c="USDM")} AS category, {_COLOR.format(c="USDM")} AS color,
       count(*) AS n_cell_weeks
FROM cur GROUP BY USDM"""

LABEL_WEEK_AXIS = """
SELECT time, CAST(row_number() OVER (ORDER BY time) - 1 AS INTEGER) AS position,
       CAST(epoch(time) AS DOUBLE) AS time_s
FROM (SELECT DISTINCT time FROM usdm_releases)"""

LABEL_GRID_TEMPLATE = """
SELECT t.time, a.lat, o.lon FROM (SELECT DISTINCT time FROM usdm_releases) t
CROSS JOIN (SELECT DISTINCT lat FROM usdm_releases) a CROSS JOIN (SELECT DISTINCT lon FROM usdm_releases) o"""

USDM_DENSE_LABEL_GRID = _with(CURRENT_LABELS_CTE) + f"""
SELECT g.time, g.lat, g.lon, cur.USDM FROM ({LABEL_GRID_TEMPLATE}) g
LEFT JOIN cur USING (time, lat, lon)"""


def _bounds_cte(axis: str, source: str = "usdm_releases") -> str:
    return f"""
{axis}_b AS (
  SELECT c AS center,
         CASE WHEN pv IS NOT NULL THEN (pv + c) / 2 WHEN nx IS NOT NULL THEN c - (nx - c) / 2
              ELSE c - 0.03125 END AS lower,
         CASE WHEN nx IS NOT NULL THEN (c + nx) / 2 WHEN pv IS NOT NULL THEN c + (c - pv) / 2
              ELSE c + 0.03125 END AS upper
  FROM (SELECT c, lag(c) OVER (ORDER BY c) AS pv, lead(c) OVER (ORDER BY c) AS nx
        FROM (SELECT DISTINCT CAST({axis} AS DOUBLE) AS c FROM {source})))"""


MAP_CELL_BOUNDS = _with(_bounds_cte("lat"), _bounds_cte("lon")) + """
SELECT 'lat' AS axis, * FROM lat_b UNION ALL SELECT 'lon' AS axis, * FROM lon_b"""

_LAYER_SELECT = f"""
SELECT t.time, a.center AS lat, o.center AS lon, a.lower AS lat_min, a.upper AS lat_max,
       o.lower AS lon_min, o.upper AS lon_max, cur.USDM,
       {_CATEGORY.format(c="cur.USDM")} AS category, {_COLOR.format(c="cur.USDM")} AS color
FROM lat_b a CROSS JOIN lon_b o CROSS JOIN weeks t
LEFT JOIN cur ON cur.time = t.time AND cur.lat = a.center AND cur.lon = o.center
WHERE a.center BETWEEN 24 AND 50 AND o.center BETWEEN -125 AND -66"""

USDM_OBSERVED_MAP_LAYER = _with(CURRENT_LABELS_CTE, _bounds_cte("lat"), _bounds_cte("lon")) + """,
weeks AS (SELECT DISTINCT time FROM usdm_releases WHERE time = TIMESTAMP '2017-08-29')""" + _LAYER_SELECT

USDM_MAP_LAYERS_ALL_WEEKS = _with(CURRENT_LABELS_CTE, _bounds_cte("lat"), _bounds_cte("lon")) + """,
weeks AS (SELECT DISTINCT time FROM usdm_releases)""" + _LAYER_SELECT


def _gaps(name: str, start: str, step: str) -> str:
    axis = f"""(SELECT time FROM (SELECT min(time) AS lo, unnest(range({start}, max(time) + INTERVAL 1 DAY, INTERVAL {step})) AS time
FROM {name}) WHERE time >= lo)"""
    return f"""
SELECT '{name}' AS dataset, e.time, false AS off_axis FROM {axis} e WHERE e.time NOT IN (SELECT time FROM {name})
UNION ALL
SELECT '{name}' AS dataset, p.time, true AS off_axis FROM (SELECT DISTINCT time FROM {name}) p WHERE p.time NOT IN {axis}"""


TIME_AXIS_GAPS = " UNION ALL ".join([
    _gaps("spei_tiles", "date_trunc('month', min(time))", "1 MONTH"),
    _gaps("obs_grid", "date_trunc('month', min(time))", "1 MONTH"),
    _gaps("usdm_releases", "min(time)", "7 DAY"), _gaps("ltd_grid", "min(time)", "7 DAY")])

SPEI_GRID_FROM_TILES = _with(SPEI_GRID_CTE) + "SELECT * FROM spei"
OBS_GRID_CLEAN = _with(OBS_CLEAN_CTE) + "SELECT * FROM obs"
LTD_GRID_CLEAN = _with(LTD_CLEAN_CTE) + "SELECT * FROM ltd"

SPEI_WEEKLY_INTERPOLATED = _with(SPEI_GRID_CTE, interpolation_cte("spei_w", "spei", "usdm_releases", SPEI)) \
    + "SELECT * FROM spei_w"
OBS_WEEKLY_INTERPOLATED = _with(OBS_CLEAN_CTE, interpolation_cte("obs_w", "obs", "usdm_releases", OBS)) \
    + "SELECT * FROM obs_w"
SPEI_WEEKLY_PERCENTILES = _with(*WEEKLY_PCT_CTES) + "SELECT * FROM spei_p"
OBS_WEEKLY_PERCENTILES = _with(*WEEKLY_PCT_CTES) + "SELECT * FROM obs_p"
# Exact percentiles of all 18 indicators; the approximate job's error bound holds with zero error.
ALL_INDICATOR_PERCENTILES = _with(*WEEKLY_PCT_CTES) + f"""
SELECT time, lat, lon, {_cols(SPEI, "s.{c}")}, {_cols(OBS, "o.{c}")}
FROM spei_p s FULL OUTER JOIN obs_p o USING (time, lat, lon)"""
OBS_WEEKLY_PERCENTILES_MASK_FIRST = _with(
    OBS_CLEAN_CTE, masked_cte("obs_m", "obs", OBS), interpolation_cte("obs_mw", "obs_m", "usdm_releases", OBS),
    percentile_cte("obs_mp", "obs_mw", OBS)) + "SELECT * FROM obs_mp"

SPEI12_PERCENTILE_VS_CLASS = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE) + """
SELECT s.time, s.lat, s.lon, s.SPEI12, cur.USDM FROM spei_p s JOIN cur USING (time, lat, lon)
WHERE s.SPEI12 IS NOT NULL AND cur.USDM IS NOT NULL"""

USDM_WEEKLY_FEATURES = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, LTD_CLEAN_CTE, FEATURES_CTE) \
    + "SELECT * FROM feats"
USDM_TRAINING_FRAME = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, LTD_CLEAN_CTE, FEATURES_CTE, TRAINING_CTE) \
    + "SELECT * FROM train"
TRAINING_ROW_POSITIONS = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, LTD_CLEAN_CTE, FEATURES_CTE, TRAINING_CTE) \
    + "SELECT time, lat, lon, row_number() OVER (ORDER BY time, lat, lon) - 1 AS position FROM train"

LTD_WEEKLY_FEATURES = _with(*LTD_PCT_CTES) + f"""
SELECT s.time, s.lat, s.lon, ltd.LTD, {_cols(SPEI, "s.{c}")}, {_cols(OBS, "o.{c}")}
FROM spei_lp s JOIN obs_lp o USING (time, lat, lon) JOIN ltd USING (time, lat, lon)"""

LTD_TRAINING_FRAME = f"""
SELECT time, lat, lon, CAST(epoch(time) AS DOUBLE) AS time_s, LTD, {_cols(LTD_MODEL)}
FROM ({LTD_WEEKLY_FEATURES})
WHERE LTD IS NOT NULL AND {" AND ".join(f"{c} IS NOT NULL" for c in LTD_MODEL)}"""

MONTHLY_INDICATOR_PERCENTILES = _with(
    SPEI_GRID_CTE, OBS_CLEAN_CTE, f"""
monthly AS (
  SELECT time, lat, lon, {_cols(SPEI, "s.{c}")}, {_cols(OBS, "o.{c}")}
  FROM spei s FULL OUTER JOIN obs o USING (time, lat, lon))""",
    masked_cte("monthly_m", "monthly", ALL), percentile_cte("monthly_p", "monthly_m", ALL)) \
    + "SELECT * FROM monthly_p"

RANKING_FRAME = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, RANKING_CTE) + "SELECT * FROM rk"

USDM_CLASS_DISTRIBUTION = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, RANKING_CTE) + """
SELECT USDM, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share FROM rk GROUP BY USDM"""

USDM_LABEL_ENTROPY = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, RANKING_CTE) + """,
dist AS (SELECT USDM, count(*) AS n, count(*) / sum(count(*)) OVER () AS p FROM rk GROUP BY USDM)
SELECT CASE WHEN count(*) <= 1 THEN 0.0 ELSE -sum(p * log2(p)) END AS entropy_bits,
       sum(n) AS n_rows, CAST(count(*) AS INTEGER) AS n_classes FROM dist"""

USDM_REVISION_REPORT = f"""
WITH first AS ({USDM_FIRST_ISSUE_LABELS}), {CURRENT_LABELS_CTE.strip()},
pairs AS (SELECT cur.USDM AS t, first.USDM AS p FROM cur JOIN first USING (time, lat, lon)
          WHERE cur.USDM IS NOT NULL AND first.USDM IS NOT NULL),
classes AS (SELECT t AS c FROM pairs UNION SELECT p FROM pairs),
per AS (
  SELECT c, (SELECT count(*) FROM pairs WHERE t = c) AS support,
            (SELECT count(*) FROM pairs WHERE p = c) AS predicted,
            (SELECT count(*) FROM pairs WHERE t = c AND p = c) AS tp
  FROM classes),
sc AS (
  SELECT c, support, CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
            CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, tp FROM per),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM sc)
SELECT CAST(c AS VARCHAR) AS name, precision, recall, f1, support FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, sum(tp) / sum(support), sum(support) FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support) FROM f
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), sum(support) FROM f"""


def _coverage(source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{c}' AS feature, time, count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> -999) AS n_valid,
       count(*) FILTER (WHERE {c} = -999) AS n_sentinel,
       (SELECT count(*) FROM (SELECT DISTINCT lat, lon FROM {source}))
         - count(*) FILTER (WHERE {c} IS NOT NULL AND {c} <> -999) - count(*) FILTER (WHERE {c} = -999) AS n_missing
FROM {source} GROUP BY time""" for c in cols)


INDICATOR_MONTHLY_COVERAGE = _with(SPEI_GRID_CTE, OBS_CLEAN_CTE) + _coverage("spei", SPEI) + " UNION ALL " \
    + _coverage("obs", OBS)


def _never(source: str, cols: list[str]) -> str:
    return " UNION ALL ".join(f"""
SELECT '{c}' AS feature, lat, lon, count(*) AS n_rows FROM {source} GROUP BY lat, lon
HAVING count(*) FILTER (WHERE isfinite(CAST({c} AS DOUBLE)) AND {c} <> -999) = 0"""
                              for c in cols)


CELLS_NEVER_VALID = _with(SPEI_GRID_CTE, OBS_CLEAN_CTE, LTD_CLEAN_CTE, CURRENT_LABELS_CTE) \
    + _never("spei", SPEI) + " UNION ALL " + _never("obs", OBS) + " UNION ALL " + _never("cur", ["USDM"]) \
    + " UNION ALL " + _never("ltd", ["LTD"])

CATALOG_CONFORMANCE = f"""
WITH long AS (
  SELECT 'spei' AS dataset, variable, TRY_CAST(unnest(string_split(cells, ',')) AS DOUBLE) AS value FROM spei_tiles
  UNION ALL {" UNION ALL ".join(f"SELECT 'obs', '{c}', CAST({c} AS DOUBLE) FROM obs_grid" for c in OBS)}
  UNION ALL SELECT 'usdm', 'USDM', CAST(USDM AS DOUBLE) FROM usdm_releases
  UNION ALL SELECT 'ltd', 'LTD', CAST(LTD AS DOUBLE) FROM ltd_grid),
counts AS (
  SELECT l.dataset, l.variable, count(*) AS n_values,
         count(*) FILTER (WHERE value IS NULL OR NOT (isfinite(value) OR isinf(value))) AS n_missing,
         count(*) FILTER (WHERE c.fill_value IS NOT NULL AND isfinite(value) AND value = c.fill_value) AS n_fill
  FROM long l JOIN indicator_catalog c ON c.dataset = l.dataset AND c.variable = l.variable
  GROUP BY l.dataset, l.variable)
SELECT c.variable, c.dataset, k.n_values IS NOT NULL AS present, coalesce(n_values, 0) AS n_values,
       coalesce(n_missing, 0) AS n_missing, coalesce(n_fill, 0) AS n_fill,
       coalesce(n_values, 0) - coalesce(n_missing, 0) - coalesce(n_fill, 0) AS n_valid
FROM indicator_catalog c LEFT JOIN counts k ON k.dataset = c.dataset AND k.variable = c.variable"""

GRID_COORDINATE_AXES = """
WITH a AS (
  SELECT DISTINCT 'spei_tiles' AS dataset, 'lat' AS axis, TRY_CAST(unnest(string_split(lats, ',')) AS DOUBLE) AS value
  FROM spei_tiles
  UNION SELECT DISTINCT 'spei_tiles', 'lon', TRY_CAST(unnest(string_split(lons, ',')) AS DOUBLE) FROM spei_tiles
  UNION SELECT DISTINCT 'obs_grid', 'lat', lat FROM obs_grid UNION SELECT DISTINCT 'obs_grid', 'lon', lon FROM obs_grid
  UNION SELECT DISTINCT 'usdm_releases', 'lat', lat FROM usdm_releases
  UNION SELECT DISTINCT 'usdm_releases', 'lon', lon FROM usdm_releases
  UNION SELECT DISTINCT 'ltd_grid', 'lat', lat FROM ltd_grid UNION SELECT DISTINCT 'ltd_grid', 'lon', lon FROM ltd_grid),
s AS (SELECT axis, value, count(DISTINCT dataset) = 4 AS in_all FROM a GROUP BY axis, value)
SELECT dataset, axis, value, CAST(row_number() OVER (PARTITION BY dataset, axis ORDER BY value) - 1 AS INTEGER)
       AS position, in_all
FROM a JOIN s USING (axis, value) WHERE value IS NOT NULL"""

USDM_REVISION_STREAM = """
WITH d AS (SELECT DISTINCT time, lat, lon, release, USDM, issued_at FROM usdm_releases),
p AS (SELECT *, lag(USDM) OVER w AS previous_usdm, lag(release) OVER w AS previous_release FROM d
      WINDOW w AS (PARTITION BY time, lat, lon ORDER BY release))
SELECT time, lat, lon, release, CAST(USDM AS INTEGER) AS USDM, CAST(previous_usdm AS INTEGER) AS previous_usdm,
       previous_release, issued_at
FROM p WHERE previous_release IS NOT NULL AND USDM IS DISTINCT FROM previous_usdm"""


CLASS_PERCENTILE_PROFILE = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, LTD_CLEAN_CTE, FEATURES_CTE, TRAINING_CTE) \
    + " UNION ALL ".join(f"""
SELECT USDM, '{c}' AS feature, count(*) AS n_rows, avg({c}) AS mean_pct, quantile_disc({c}, 0.5) AS median_pct
FROM train GROUP BY USDM""" for c in USDM_MODEL)

USDM_FEATURE_DRIFT = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, LTD_CLEAN_CTE, FEATURES_CTE, TRAINING_CTE) + """
SELECT feature, year, n_rows, mean_pct,
       mean_pct - sum(n_rows * mean_pct) OVER (PARTITION BY feature) / sum(n_rows) OVER (PARTITION BY feature) AS shift
FROM (""" + " UNION ALL ".join(f"""
SELECT '{c}' AS feature, CAST(year(time) AS INTEGER) AS year, count(*) AS n_rows, avg({c}) AS mean_pct
FROM train GROUP BY year(time)""" for c in USDM_MODEL) + ")"


HALF_DEGREE_REGRID = _with(*WEEKLY_PCT_CTES, CURRENT_LABELS_CTE, LTD_CLEAN_CTE, FEATURES_CTE) + f""",
coarse AS (SELECT * REPLACE (floor(lat * 2) / 2 + 0.25 AS lat, floor(lon * 2) / 2 + 0.25 AS lon) FROM feats),
means AS (SELECT time, lat, lon, CAST(count(*) AS INTEGER) AS n_cells, {_cols(ALL, "avg({c}) AS {c}")} FROM coarse GROUP BY time, lat, lon),
""" + ",".join(f"""
top_{c} AS (SELECT time, lat, lon, arg_max({c}, n * 100 + {c}) AS {c} FROM
  (SELECT time, lat, lon, {c}, count(*) AS n FROM coarse WHERE {c} IS NOT NULL GROUP BY ALL) GROUP BY time, lat, lon)""" for c in ("USDM", "LTD")) + f"""
SELECT time, lat, lon, n_cells, USDM, LTD, {_cols(ALL, "{c}")}
FROM means LEFT JOIN top_USDM USING (time, lat, lon) LEFT JOIN top_LTD USING (time, lat, lon)"""

USDM_ANALOG_WEEKS = _with(CURRENT_LABELS_CTE) + """,
pairs AS (
  SELECT a.time, b.time AS analog_time, avg(abs(a.USDM - b.USDM)) AS mean_diff, count(*) AS n_cells
  FROM cur a JOIN cur b ON a.lat = b.lat AND a.lon = b.lon AND b.time <= a.time - INTERVAL 364 DAY
  WHERE a.USDM IS NOT NULL AND b.USDM IS NOT NULL GROUP BY ALL)
SELECT time, CAST(row_number() OVER (PARTITION BY time ORDER BY mean_diff, analog_time DESC) - 1 AS INT) AS position,
       analog_time, mean_diff, n_cells
FROM pairs QUALIFY position < 5"""


def oracle_queries() -> dict[str, str]:
    """Job name -> SQL text for every job whose result SQL states exactly."""
    return {
        "usdm_release_stream_merge": USDM_CURRENT_LABELS,
        "usdm_weekly_class_area_stream": WEEKLY_DROUGHT_AREA_SHARE,
        "usdm_analog_weeks": USDM_ANALOG_WEEKS,
        "label_grid_template": LABEL_GRID_TEMPLATE,
        "usdm_dense_label_grid": USDM_DENSE_LABEL_GRID,
        "map_cell_bounds": MAP_CELL_BOUNDS,
        "usdm_observed_map_layer": USDM_OBSERVED_MAP_LAYER,
        "usdm_map_layers_all_weeks": USDM_MAP_LAYERS_ALL_WEEKS,
        "spei_grid_from_tiles": SPEI_GRID_FROM_TILES,
        "spei_tiles_stream_ingest": SPEI_GRID_FROM_TILES,
        "obs_grid_clean": OBS_GRID_CLEAN,
        "ltd_grid_clean": LTD_GRID_CLEAN,
        "obs_percentiles_incremental": OBS_WEEKLY_PERCENTILES,
        "training_row_positions": TRAINING_ROW_POSITIONS,
        "indicator_monthly_coverage": INDICATOR_MONTHLY_COVERAGE,
        "cells_never_valid": CELLS_NEVER_VALID,
        "catalog_conformance": CATALOG_CONFORMANCE,
        "grid_coordinate_axes": GRID_COORDINATE_AXES,
        "usdm_revision_stream": USDM_REVISION_STREAM,
        "class_percentile_profile": CLASS_PERCENTILE_PROFILE,
        "usdm_feature_drift": USDM_FEATURE_DRIFT,
    }
