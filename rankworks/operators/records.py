"""Station catalogue and tree inventory jobs: reports, validation and typing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankworks.functions.fields import cut, field, split_fields
from rankworks.sources.records import (
    STATION_LAYOUT,
    TREE_COLUMNS,
    delimited_fields,
    fixed_width_fields,
    skip_preamble,
)

STATION_PREAMBLE = 22
STATION_RECORD_WIDTH = 82
# The inventory's field that holds "latitude,longitude".
TREE_POSITION = 11
# The catalogue writes a missing altitude as -999.9.
MISSING_ALTITUDE = -999.9

# A plain decimal number, optionally signed.
DECIMAL_POINT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same, with '.' or ',' as decimal mark.
DECIMAL_POINT_OR_COMMA = r"^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)\z"


def parse_decimal(text: Column, comma: bool = False) -> Column:
    """A trimmed decimal number as a double, null when it does not parse."""
    t = F.trim(text)
    pattern = DECIMAL_POINT_OR_COMMA if comma else DECIMAL_POINT
    value = F.replace(t, F.lit(","), F.lit(".")) if comma else t
    return F.when(t.rlike(pattern), value.try_cast("double"))


# --------------------------------------------------------------------------
# Station catalogue


def station_records(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """Catalogue records with the raw padded fields of the station layout."""
    return fixed_width_fields(skip_preamble(lines, skip), STATION_LAYOUT)


def station_report(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """One labelled line per record; null when the line is too short for a field."""
    recs = station_records(lines, skip)
    report = F.concat(
        F.lit("Station "), F.col("record_no").cast("string"),
        F.lit(" : USAF = "), F.col("usaf"),
        F.lit(" , name = "), F.col("name"),
        F.lit(" , country = "), F.col("country"),
        F.lit(" , height = "), F.col("height"),
    )
    return recs.select(
        "path", "line_no", "record_no", "usaf", "name", "country", "height", report.alias("report")
    )


def _station_reason() -> Column:
    return F.when(F.char_length("line") < STATION_RECORD_WIDTH, F.lit("short")).when(
        ~F.substring("line", 1, 6).rlike(r"^[A-Z0-9]{6}\z"), F.lit("bad_site_id")
    )


def station_checked(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """Every record with its typed fields and ``reason`` (null when valid)."""
    recs = skip_preamble(lines, skip)
    country = F.trim(cut("line", 43, 45))
    height = parse_decimal(cut("line", 74, 82))
    return recs.select(
        "path",
        "line_no",
        "line",
        _station_reason().alias("reason"),
        F.trim(cut("line", 0, 6)).alias("site_id"),
        F.trim(cut("line", 13, 42)).alias("name"),
        F.when(country != "", country).alias("country"),
        F.when(height != F.lit(MISSING_ALTITUDE), height).alias("height_m"),
    )


def station_line_quarantine(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """Records that cannot give the catalogue fields, with the reason."""
    return (
        skip_preamble(lines, skip)
        .select("path", "line_no", "line", _station_reason().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def station_heights(lines: DataFrame, skip: int = STATION_PREAMBLE, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid records, typed: trimmed ids, names and codes, altitude in metres.

    ``keep`` names per-file columns of ``lines`` carried along.
    """
    recs = skip_preamble(lines, skip, keep).filter(_station_reason().isNull())
    country = F.trim(cut("line", 43, 45))
    height = parse_decimal(cut("line", 74, 82))
    return recs.select(
        "path",
        "line_no",
        F.trim(cut("line", 0, 6)).alias("site_id"),
        F.trim(cut("line", 13, 42)).alias("name"),
        F.when(country != "", country).alias("country"),
        F.when(height != F.lit(MISSING_ALTITUDE), height).alias("height_m"),
        *keep,
    )


def station_catalogue_current(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """One current row per site: its newest listing across all releases.

    Newest means the latest ``loaded_at``, then the greater path, then the
    greater line number.  ``loaded_at`` is a per-file column carried with
    each record, so no join is needed; ``max_by`` is an aggregate, so each
    task reduces its own listings of a site before anything is shuffled.
    """
    return merge_listings(station_heights(lines, skip, keep=("loaded_at",)))


def merge_listings(listings: DataFrame) -> DataFrame:
    """Reduce listings ``(site_id, name, country, height_m, loaded_at, path, line_no[, n])``.

    Used both for a whole history and to upsert one release into a current
    table (whose rows carry their listing count ``n_listings``).
    """
    if "n_listings" not in listings.columns:
        listings = listings.withColumn("n_listings", F.lit(1).cast("long"))
    order = F.struct("loaded_at", "path", "line_no")
    latest = F.max_by(
        F.struct("name", "country", "height_m", "loaded_at", "path", "line_no"), order
    )
    return (
        listings.groupBy("site_id")
        .agg(latest.alias("c"), F.sum("n_listings").alias("n_listings"))
        .select(
            "site_id",
            "c.name",
            "c.country",
            "c.height_m",
            "c.loaded_at",
            "c.path",
            F.col("n_listings").cast("long").alias("n_listings"),
            "c.line_no",
        )
    )


def degrees(latitude: Column, longitude: Column) -> tuple[Column, Column]:
    """A position as two doubles, both null unless it is a pair of plain numbers within the globe's range."""
    plain = latitude.rlike(DECIMAL_POINT) & longitude.rlike(DECIMAL_POINT)
    lat, lon = latitude.try_cast("double"), longitude.try_cast("double")
    valid = plain & lat.between(-90, 90) & lon.between(-180, 180)
    return F.when(valid, lat).alias("latitude"), F.when(valid, lon).alias("longitude")


def station_positions(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """Position and altitude of every current site that has a position: ``(site_id, latitude, longitude, height_m)``.

    The record of a site is the one that ``station_catalogue_current`` keeps.
    """
    listed = station_heights(lines.withColumn("record", F.col("line")), skip, keep=("loaded_at", "record"))
    last = F.max_by(F.struct("height_m", "record"), F.struct("loaded_at", "path", "line_no"))
    current = listed.groupBy("site_id").agg(last.alias("c"))
    position = degrees(F.trim(cut("c.record", 54, 62)), F.trim(cut("c.record", 63, 72)))
    return current.select("site_id", *position, "c.height_m").filter(F.col("latitude").isNotNull())


def stations_per_country(current: DataFrame) -> DataFrame:
    """Current stations per territory code (blank codes as one null group)."""
    return current.groupBy("country").agg(
        F.count(F.lit(1)).alias("n_sites"),
        F.count("height_m").alias("n_with_height"),
        F.avg("height_m").alias("avg_height_m"),
    )


# --------------------------------------------------------------------------
# Tree inventory


def tree_records(lines: DataFrame, header: int = 1) -> DataFrame:
    """Inventory records after the header: tree id, year and height as raw text."""
    return delimited_fields(skip_preamble(lines, header), TREE_COLUMNS, ";")


def tree_report(lines: DataFrame, skip: int = STATION_PREAMBLE) -> DataFrame:
    """Year and height of each line after ``skip`` lines, with its physical number."""
    recs = delimited_fields(skip_preamble(lines, skip), TREE_COLUMNS, ";")
    report = F.concat(
        F.lit("Arbre "), F.col("line_no").cast("string"),
        F.lit(" : year = "), F.col("year"),
        F.lit(" , height = "), F.col("height"),
    )
    return recs.select("path", "line_no", "year", "height", report.alias("report"))


def _tree_reason(parts: Column) -> Column:
    first = field(parts, 0)
    return F.when(F.size(parts) < 8, F.lit("too_few_fields")).when(
        ~first.rlike(r"^[0-9]+\z"), F.lit("bad_tree_id")
    )


def tree_checked(lines: DataFrame, header: int = 1) -> DataFrame:
    """Every record with its raw fields and ``reason`` (null when usable)."""
    recs = skip_preamble(lines, header)
    parts = split_fields("line", ";")
    return recs.select(
        "path",
        "line_no",
        "record_no",
        "line",
        _tree_reason(parts).alias("reason"),
        *[field(parts, i).alias(name) for name, i in TREE_COLUMNS],
    )


def tree_line_quarantine(lines: DataFrame, header: int = 1) -> DataFrame:
    """Records without a usable id, year and height position, with the reason."""
    recs = skip_preamble(lines, header)
    return (
        recs.select("path", "line_no", "line", _tree_reason(split_fields("line", ";")).alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def tree_positions(lines: DataFrame, header: int = 1) -> DataFrame:
    """Usable tree records with a position: ``(path, line_no, tree_id, latitude, longitude)``."""
    recs = skip_preamble(lines, header).withColumn("parts", split_fields("line", ";"))
    at = F.split(field("parts", TREE_POSITION), ",", -1)
    valid = recs.filter(_tree_reason(F.col("parts")).isNull() & (F.size(at) == 2))
    placed = valid.select("path", "line_no", field("parts", 0).alias("tree_id"), *degrees(field(at, 0), field(at, 1)))
    return placed.filter(F.col("latitude").isNotNull())


def tree_height_by_year(lines: DataFrame, header: int = 1) -> DataFrame:
    """Tree count and height statistics per planting year."""
    recs = skip_preamble(lines, header).select(split_fields("line", ";").alias("parts"))
    valid = recs.filter(_tree_reason(F.col("parts")).isNull())
    year = F.trim(field("parts", 6))
    typed = valid.select(
        F.when(year.rlike(r"^[0-9]{4}\z"), year.cast("int")).alias("year"),
        parse_decimal(field("parts", 7), comma=True).alias("height_m"),
    ).filter(F.col("year").isNotNull() & F.col("height_m").isNotNull())
    return typed.groupBy("year").agg(
        F.count(F.lit(1)).alias("n_trees"),
        F.avg("height_m").alias("avg_height_m"),
        F.max("height_m").alias("max_height_m"),
    )
