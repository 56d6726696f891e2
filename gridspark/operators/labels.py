"""Merging weekly drought-class releases into label grids.

A release restates the class of some cell-weeks; the release with the
greatest number wins.  Every helper here groups the releases once by
``(time, lat, lon)``: a cell-week appears in only a few releases, so each
group is small however large the feed grows, and the partial aggregate folds
repeated deliveries before the shuffle.  The bulk backfill release is a hot
value of ``release``, never of the grouping key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridspark.schema import KEY


def label_history(releases: DataFrame, as_of: int | None = None,
                  label: str = "USDM") -> DataFrame:
    """One row per cell-week with its distinct ``(release, class)`` entries.

    Columns: the key, ``entries`` (sorted by release), ``latest_issue``
    (struct of the greatest release and its delivery instant) and
    ``conflict`` (a release gave the cell-week two different classes).
    """
    rows = releases if as_of is None else releases.filter(F.col("release") <= F.lit(as_of))
    hist = rows.groupBy(*KEY).agg(
        F.array_sort(F.collect_set(F.struct(F.col("release"), F.col(label).alias("label"))))
        .alias("entries"),
        F.max(F.struct("release", "issued_at")).alias("latest_issue"),
    )
    releases_seen = F.transform("entries", lambda e: e["release"])
    return hist.withColumn(
        "conflict", F.size(F.array_distinct(releases_seen)) < F.size("entries"))


def _checked(value: Column, conflict: Column, what: str) -> Column:
    """``value``, or a job failure where one release carries two classes."""
    return F.when(conflict, F.raise_error(F.lit(
        f"{what}: one release carries two different classes for the same cell-week"))
    ).otherwise(value)


# Classes stand beside their release in one number, so that plain hash aggregates find the winning
# row: the release above, the class in the lower bits, 0 for a missing class.
_CLASS_BITS = 8
_CLASS_SHIFT = 100


def _packed(label: str) -> Column:
    value = F.coalesce(F.col(label).cast("bigint") + _CLASS_SHIFT, F.lit(0))
    return F.shiftleft(F.col("release").cast("bigint"), _CLASS_BITS) + value


def _unpacked(packed: Column) -> Column:
    value = packed.bitwiseAND((1 << _CLASS_BITS) - 1)
    return F.when(value > 0, value - _CLASS_SHIFT).cast("int")


def current_labels(releases: DataFrame, label: str = "USDM", key: list[str] = KEY) -> DataFrame:
    """The current class of every cell-week: the row of its greatest release wins.

    A later NULL erases an earlier class.  Output: key, class, ``release``,
    ``issued_at``.  The job fails if a release conflicts with itself.
    Classes lie between -99 and 155.

    Two aggregates find it: per release, whose smallest and greatest class must
    agree, and over the releases.  ``key`` may add a column to the cell-week that
    the rows are spread by already; then neither needs a shuffle.
    """
    rows = releases.select(*key, "release", _packed(label).alias("p"), "issued_at")
    per = rows.groupBy(*key, "release").agg(F.min("p").alias("lo"), F.max("p").alias("p"), F.max("issued_at").alias("issued_at"))
    best = per.groupBy(*key).agg(F.max("p").alias("p"), F.max(F.col("lo") != F.col("p")).alias("conflict"),
                                 F.max_by("issued_at", "release").alias("issued_at"))
    return best.select(*key, _checked(_unpacked(F.col("p")), F.col("conflict"), "current labels").alias(label),
                       F.shiftright("p", _CLASS_BITS).alias("release"), "issued_at")


def first_issue_labels(releases: DataFrame, label: str = "USDM") -> DataFrame:
    """The class first issued for every cell-week, with that release number."""
    hist = label_history(releases, label=label)
    first = F.element_at("entries", 1)
    return hist.select(*KEY, first["label"].cast("int").alias(label),
                       first["release"].alias("release"))


def first_and_current(releases: DataFrame, label: str = "USDM") -> DataFrame:
    """The class first issued and the current one of every cell-week; fails like :func:`current_labels`."""
    hist = label_history(releases, label=label)
    now = _checked(F.element_at("entries", -1)["label"], F.col("conflict"), "first and current labels")
    return hist.select(*KEY, F.element_at("entries", 1)["label"].cast("int").alias("first"), now.cast("int").alias("current"))


def labels_as_of(releases: DataFrame, as_of: int | None, label: str = "USDM") -> DataFrame:
    """The label grid as it stood after release ``as_of`` (all releases if None)."""
    hist = label_history(releases, as_of=as_of, label=label)
    last = F.element_at("entries", -1)
    return hist.select(
        *KEY,
        _checked(last["label"], F.col("conflict"), "labels as of release").cast("int").alias(label),
        last["release"].alias("release"))


def revision_log(releases: DataFrame, label: str = "USDM") -> DataFrame:
    """Cell-weeks carried by two or more releases, first versus current class."""
    hist = label_history(releases, label=label)
    first = F.element_at("entries", 1)
    last = F.element_at("entries", -1)
    n_rel = F.size(F.array_distinct(F.transform("entries", lambda e: e["release"])))
    issued = F.col("latest_issue.issued_at")
    issued_day = F.date_from_unix_date(F.floor(F.unix_seconds(issued) / F.lit(86400)).cast("int"))
    return (hist.filter(n_rel >= 2).select(
        *KEY,
        first["label"].cast("int").alias(f"first_{label.lower()}"),
        last["label"].cast("int").alias(f"current_{label.lower()}"),
        n_rel.cast("int").alias("n_releases"),
        (~first["label"].eqNullSafe(last["label"])).alias("changed"),
        issued.alias("last_issued_at"),
        F.datediff(issued_day, F.col("time").cast("date")).cast("int").alias("lateness_days"),
    ))


def revisions(releases: DataFrame, label: str = "USDM") -> DataFrame:
    """Every ``(cell-week, release)`` whose class differs from the nearest earlier release.

    NULL versus a class counts as a change.  Output: key, ``release``, the
    class, ``previous_<label>``, ``previous_release``, ``issued_at``.
    """
    hist = label_history(releases, label=label).filter(F.size("entries") >= 2)
    pairs = F.filter(
        F.transform(F.sequence(F.lit(2), F.size("entries")),
                    lambda i: F.struct(F.element_at("entries", i).alias("cur"),
                                       F.element_at("entries", i - 1).alias("prev"))),
        lambda p: ~p["cur"]["label"].eqNullSafe(p["prev"]["label"]))
    alerts = hist.select(*KEY, F.explode(pairs).alias("p"))
    issued = releases.groupBy("release").agg(F.min("issued_at").alias("issued_at"))
    return (alerts.select(
        *KEY, F.col("p.cur.release").alias("release"),
        F.col("p.cur.label").cast("int").alias(label),
        F.col("p.prev.label").cast("int").alias(f"previous_{label.lower()}"),
        F.col("p.prev.release").alias("previous_release"))
        .join(issued, "release", "left")
        .select(*KEY, "release", label, f"previous_{label.lower()}", "previous_release", "issued_at"))
