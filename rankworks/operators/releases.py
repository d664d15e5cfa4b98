"""Comparing complete catalogue releases with each other.

Every listing is sent to its own release and to the next one, where both
meet by site.  So each release is compared with the one before in one shuffle
that is keyed by release and site, and no task holds a release or a site's whole past.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankworks.operators.records import STATION_PREAMBLE, station_heights

VALUES = ("name", "country", "height_m")


def release_of(path: str = "path") -> F.Column:
    """The folder of a file: everything before the last '/' of its path."""
    return F.regexp_replace(path, r"/[^/]*\z", "")


def number_releases(lines: DataFrame) -> DataFrame:
    """All releases in code-point order: ``(release, n)`` from 1, one row each."""
    releases = lines.select(release_of().alias("release")).distinct()
    return releases.withColumn("n", F.row_number().over(Window.orderBy("release")))


def site_listings(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """What each release says of a site: ``(release, site_id, listed)``.

    Of several valid records the one with the greatest path, line number and
    line counts.  ``listed`` holds name, country and altitude.
    """
    valid = station_heights(lines.withColumn("record", F.col("line")), skip, keep=("record",))
    last = F.max_by(F.struct(*VALUES), F.struct("path", "line_no", "record"))
    return valid.groupBy(release_of().alias("release"), "site_id").agg(last.alias("listed"))


def release_changes(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """Sites that differ between a release and the one before: ``(release, site_id, change)``.

    ``change`` is ``added``, ``removed`` or ``changed`` (name, country or
    altitude; two nulls are equal).  Every folder with a file is a release, also without a valid record.
    """
    releases = number_releases(lines)
    listed = site_listings(lines, skip).join(F.broadcast(releases), "release")
    nothing = F.lit(None).cast(listed.schema["listed"].dataType)
    here = F.struct("n", F.col("listed").alias("now"), nothing.alias("before"))
    following = F.struct((F.col("n") + 1).alias("n"), nothing.alias("now"), F.col("listed").alias("before"))
    met = listed.select("site_id", F.inline(F.array(here, following))).groupBy("n", "site_id").agg(F.max("now").alias("now"), F.max("before").alias("before"))
    change = F.when(F.col("before").isNull(), "added").when(F.col("now").isNull(), "removed").when(~F.col("now").eqNullSafe(F.col("before")), "changed")
    # The last release has no successor, so what was sent there finds no number.
    return met.select("n", "site_id", change.alias("change")).filter(F.col("change").isNotNull()).join(F.broadcast(releases), "n").select("release", "site_id", "change")


def site_history(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """Periods of consecutive releases that say the same of a site.

    Returns ``(site_id, first_release, last_release, n_releases, name, country, height_m)``.
    A release that does not list the site ends its period.
    """
    releases = number_releases(lines)
    listed = site_listings(lines, skip).join(F.broadcast(releases), "release")
    # A site has at most one row per release here.
    by_site = Window.partitionBy("site_id").orderBy("n")
    goes_on = (F.lag("n").over(by_site) == F.col("n") - 1) & F.lag("listed").over(by_site).eqNullSafe(F.col("listed"))
    marked = listed.withColumn("new", F.when(goes_on, 0).otherwise(1)).withColumn("period", F.sum("new").over(by_site))
    periods = marked.groupBy("site_id", "period").agg(
        F.min("release").alias("first_release"), F.max("release").alias("last_release"), F.count(F.lit(1)).alias("n_releases"), F.first("listed").alias("listed")
    )
    return periods.select("site_id", "first_release", "last_release", "n_releases", *(F.col(f"listed.{v}").alias(v) for v in VALUES))
