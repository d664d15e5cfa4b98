"""Station catalogue and tree inventory jobs over their line tables.

Each function takes the folder holding the tables and returns a DataFrame.
The SQL constants state the same results in plain SQL over the same tables;
the tests compare the two.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rankworks.operators import records as R
from rankworks.plans import jobs
from rankworks.plans.tables import table, table_files
from rankworks.session import scratch_path
from rankworks.sources.records import TREE_COLUMNS, delimited_fields, fixed_width_fields
from rankworks.streaming import jobs as S


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "station_lines")


def _trees(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "tree_lines")


def skip_preamble(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines after each file's 22 preamble lines, numbered from 1."""
    return R.skip_preamble(_stations(spark, data_dir), R.STATION_PREAMBLE)


def read_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalogue's raw padded fields of every record."""
    return fixed_width_fields(skip_preamble(spark, data_dir))


def station_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.station_report(_stations(spark, data_dir))


def station_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the catalogue: typed records and a quarantine table, both written."""
    root = scratch_path(spark, "station-validation")
    return jobs.validate_stations(
        _stations(spark, data_dir), os.path.join(root, "records"), os.path.join(root, "quarantine")
    )


def station_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.station_heights(_stations(spark, data_dir))


def station_catalogue_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current catalogue, kept by merging each release as it streams in."""
    root = scratch_path(spark, "catalogue")
    S.stream_station_catalogue(
        spark, table_files(spark, data_dir, "station_lines"), os.path.join(root, "table"), os.path.join(root, "checkpoint")
    )
    current = S.current_catalogue(spark, os.path.join(root, "table"))
    return current.select("site_id", "name", "country", "height_m", "loaded_at", "path", "n_listings")


def stations_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stations_per_country(R.station_catalogue_current(_stations(spark, data_dir)))


def read_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tree id, year and height fields of every record after the header line."""
    return delimited_fields(R.skip_preamble(_trees(spark, data_dir), 1), TREE_COLUMNS, ";")


def tree_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tree_report(_trees(spark, data_dir))


def tree_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the inventory: usable records and a quarantine table, both written."""
    root = scratch_path(spark, "tree-validation")
    return jobs.validate_trees(
        _trees(spark, data_dir), os.path.join(root, "records"), os.path.join(root, "quarantine")
    )


def tree_height_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.tree_height_by_year(_trees(spark, data_dir))


# ---------------------------------------------------------------------------
# The same results in SQL, over the tables as views of their own names.

STATION_CTE = r"""
slines AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS line
  FROM (SELECT DISTINCT path, line_no, line FROM station_lines)
),
recs AS (SELECT path, line_no, line_no - 22 AS record_no, line FROM slines WHERE line_no > 22),
fields AS (
  SELECT path, line_no, record_no,
         CASE WHEN length(line) >= 7 THEN substr(line, 1, 7) END AS usaf,
         CASE WHEN length(line) >= 43 THEN substr(line, 14, 30) END AS name,
         CASE WHEN length(line) >= 46 THEN substr(line, 44, 3) END AS country,
         CASE WHEN length(line) >= 82 THEN substr(line, 75, 8) END AS height
  FROM recs
),
checked AS (
  SELECT path, line_no, line,
         CASE WHEN length(line) < 82 THEN 'short'
              WHEN NOT regexp_matches(substr(line, 1, 6), '^[A-Z0-9]{6}$') THEN 'bad_site_id' END AS reason
  FROM recs
),
typed AS (
  SELECT path, line_no, trim(substr(line, 1, 6)) AS site_id, trim(substr(line, 14, 29)) AS name,
         nullif(trim(substr(line, 44, 2)), '') AS country,
         CASE WHEN regexp_matches(trim(substr(line, 75, 8)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
                   AND trim(substr(line, 75, 8))::DOUBLE <> -999.9
              THEN trim(substr(line, 75, 8))::DOUBLE END AS height_m
  FROM checked WHERE reason IS NULL
),
listed AS (
  SELECT t.*, l.loaded_at FROM typed t JOIN (SELECT DISTINCT path, loaded_at FROM station_lines) l ON t.path = l.path
),
current_rows AS (
  SELECT site_id, name, country, height_m, loaded_at, path,
         count(*) OVER (PARTITION BY site_id)::BIGINT AS n_listings,
         row_number() OVER (PARTITION BY site_id ORDER BY loaded_at DESC, path DESC, line_no DESC) AS rn
  FROM listed
)
"""

SKIP_PREAMBLE_SQL = "WITH " + STATION_CTE + "SELECT path, line_no, record_no, line FROM recs"
READ_FIXED_WIDTH_SQL = (
    "WITH " + STATION_CTE + "SELECT path, line_no, record_no, usaf, name, country, height FROM fields"
)
STATION_REPORT_SQL = (
    "WITH " + STATION_CTE + "SELECT path, line_no, record_no, usaf, name, country, height, "
    "'Station ' || record_no || ' : USAF = ' || usaf || ' , name = ' || name || ' , country = ' "
    "|| country || ' , height = ' || height AS report FROM fields"
)
STATION_LINE_QUARANTINE_SQL = (
    "WITH " + STATION_CTE + "SELECT path, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
)
STATION_HEIGHTS_SQL = (
    "WITH " + STATION_CTE + "SELECT path, line_no, site_id, name, country, height_m FROM typed"
)
STATION_CATALOGUE_CURRENT_SQL = (
    "WITH " + STATION_CTE + "SELECT site_id, name, country, height_m, loaded_at, path, n_listings "
    "FROM current_rows WHERE rn = 1"
)
STATIONS_PER_COUNTRY_SQL = (
    "WITH " + STATION_CTE + "SELECT country, count(*)::BIGINT AS n_sites, count(height_m)::BIGINT "
    "AS n_with_height, avg(height_m) AS avg_height_m FROM current_rows WHERE rn = 1 GROUP BY country"
)

TREE_CTE = r"""
tlines AS (
  SELECT path, line_no, regexp_replace(line, '\r$', '') AS line
  FROM (SELECT DISTINCT path, line_no, line FROM tree_lines)
),
trecs AS (SELECT path, line_no, line, string_split(line, ';') AS parts FROM tlines WHERE line_no > 1),
tchecked AS (
  SELECT path, line_no, line, parts,
         CASE WHEN len(parts) < 8 THEN 'too_few_fields'
              WHEN NOT regexp_matches(parts[1], '^[0-9]+$') THEN 'bad_tree_id' END AS reason
  FROM trecs
),
ttyped AS (
  SELECT CASE WHEN regexp_matches(trim(parts[7]), '^[0-9]{4}$') THEN trim(parts[7])::INTEGER END AS year,
         CASE WHEN regexp_matches(trim(parts[8]), '^[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+)$')
              THEN replace(trim(parts[8]), ',', '.')::DOUBLE END AS height_m
  FROM tchecked WHERE reason IS NULL
)
"""

READ_DELIMITED_SQL = (
    "WITH " + TREE_CTE + "SELECT path, line_no, line_no - 1 AS record_no, parts[1] AS tree_id, "
    "parts[7] AS year, parts[8] AS height FROM trecs"
)
TREE_REPORT_SQL = (
    "WITH " + TREE_CTE + "SELECT path, line_no, parts[7] AS year, parts[8] AS height, "
    "'Arbre ' || line_no || ' : year = ' || parts[7] || ' , height = ' || parts[8] AS report "
    "FROM trecs WHERE line_no > 22"
)
TREE_LINE_QUARANTINE_SQL = (
    "WITH " + TREE_CTE + "SELECT path, line_no, line, reason FROM tchecked WHERE reason IS NOT NULL"
)
TREE_HEIGHT_BY_YEAR_SQL = (
    "WITH " + TREE_CTE + "SELECT year, count(*)::BIGINT AS n_trees, avg(height_m) AS avg_height_m, "
    "max(height_m) AS max_height_m FROM ttyped WHERE year IS NOT NULL AND height_m IS NOT NULL GROUP BY year"
)
