"""Jobs over measuring sites: how the catalogue changes, and which site is near.

Each function takes the folder holding the tables and returns a DataFrame.
The SQL constants state the same results in plain SQL; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankworks.operators import records as R
from rankworks.operators import releases
from rankworks.operators.places import nearest_places
from rankworks.plans.record_jobs import STATION_CTE, TREE_CTE
from rankworks.plans.tables import table
from rankworks.storage import stored


def station_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites added, removed and changed in each release of the complete catalogue."""
    return releases.release_changes(table(spark, data_dir, "station_release_lines"))


def station_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each site at any release, as periods without a change."""
    return releases.site_history(table(spark, data_dir, "station_release_lines"))


def tree_nearest_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every tree with a position, with its nearest measuring site and that site's altitude."""
    trees = stored(R.tree_positions(table(spark, data_dir, "tree_lines")), "trees")
    sites = R.station_positions(table(spark, data_dir, "station_lines"))
    near = nearest_places(trees, sites.select("latitude", "longitude", "site_id", F.col("height_m").alias("site_height_m")), "site_id")
    return trees.join(near, ["latitude", "longitude"]).select("path", "line_no", "tree_id", "site_id", "distance_km", "site_height_m")


RELEASE_CTE = r"""
releases AS (
  SELECT release, row_number() OVER (ORDER BY release) AS n
  FROM (SELECT DISTINCT regexp_replace(path, '/[^/]*$', '') AS release FROM station_release_lines)
),
slines AS (SELECT DISTINCT path, line_no, line AS record, regexp_replace(line, '\r$', '') AS line FROM station_release_lines),
typed AS (
  SELECT regexp_replace(path, '/[^/]*$', '') AS release, trim(substr(line, 1, 6)) AS site_id, trim(substr(line, 14, 29)) AS name,
         nullif(trim(substr(line, 44, 2)), '') AS country,
         CASE WHEN regexp_matches(trim(substr(line, 75, 8)), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
              THEN nullif(trim(substr(line, 75, 8))::DOUBLE, -999.9) END AS height_m, path, line_no, record
  FROM slines WHERE line_no > 22 AND length(line) >= 82 AND regexp_matches(substr(line, 1, 6), '^[A-Z0-9]{6}$')
),
listed AS (
  SELECT n, release, site_id, name, country, height_m FROM typed JOIN releases USING (release)
  QUALIFY row_number() OVER (PARTITION BY release, site_id ORDER BY path DESC, line_no DESC, record DESC) = 1
)
"""

STATION_RELEASE_DIFF_SQL = (
    "WITH " + RELEASE_CTE + """,
met AS (
  SELECT coalesce(a.n, b.n + 1) AS n, coalesce(a.site_id, b.site_id) AS site_id,
         CASE WHEN b.n IS NULL THEN 'added' WHEN a.n IS NULL THEN 'removed'
              WHEN (a.name, a.country, a.height_m) IS DISTINCT FROM (b.name, b.country, b.height_m) THEN 'changed' END AS change
  FROM listed a FULL JOIN listed b ON a.site_id = b.site_id AND a.n = b.n + 1
)
SELECT r.release, m.site_id, m.change FROM met m JOIN releases r ON m.n = r.n WHERE m.change IS NOT NULL"""
)

STATION_HISTORY_SQL = (
    "WITH " + RELEASE_CTE + """,
grouped AS (
  SELECT *, n - row_number() OVER (PARTITION BY site_id, name, country, height_m ORDER BY n) AS island FROM listed
)
SELECT site_id, min(release) AS first_release, max(release) AS last_release, count(*)::BIGINT AS n_releases, name, country, height_m
FROM grouped GROUP BY site_id, name, country, height_m, island"""
)

TREE_NEAREST_STATION_SQL = (
    "WITH " + STATION_CTE + "," + TREE_CTE + r""",
at_site AS (
  SELECT c.site_id, c.height_m, trim(substr(s.line, 55, 8)) AS lat, trim(substr(s.line, 64, 9)) AS lon
  FROM (SELECT l.*, row_number() OVER (PARTITION BY site_id ORDER BY loaded_at DESC, path DESC, line_no DESC) AS rn FROM listed l) c
  JOIN slines s ON c.path = s.path AND c.line_no = s.line_no WHERE c.rn = 1
),
at_tree AS (
  SELECT path, line_no, parts[1] AS tree_id, string_split(parts[12], ',') AS pos FROM tchecked WHERE reason IS NULL AND len(parts) > 11
),
sites AS (
  SELECT site_id, height_m, lat::DOUBLE AS lat, lon::DOUBLE AS lon FROM at_site
  WHERE regexp_matches(lat, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND regexp_matches(lon, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND abs(try_cast(lat AS DOUBLE)) <= 90 AND abs(try_cast(lon AS DOUBLE)) <= 180
),
trees AS (
  SELECT path, line_no, tree_id, pos[1]::DOUBLE AS lat, pos[2]::DOUBLE AS lon FROM at_tree
  WHERE len(pos) = 2 AND regexp_matches(pos[1], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') AND regexp_matches(pos[2], '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$')
    AND abs(try_cast(pos[1] AS DOUBLE)) <= 90 AND abs(try_cast(pos[2] AS DOUBLE)) <= 180
),
apart AS (
  SELECT t.path, t.line_no, t.tree_id, s.site_id, s.height_m, 2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(t.lat - s.lat) / 2), 2) + cos(radians(t.lat)) * cos(radians(s.lat)) * pow(sin(radians(t.lon - s.lon) / 2), 2)))) AS km
  FROM trees t, sites s
)
SELECT path, line_no, tree_id, b.site_id, b.km AS distance_km, b.height_m AS site_height_m FROM (
  SELECT path, line_no, tree_id, min({'r': round(km, 6), 'site_id': site_id, 'km': km, 'height_m': height_m}) AS b
  FROM apart GROUP BY path, line_no, tree_id)"""
)
