"""Chart data from the earthquake catalogue: yearly band series, reshaping, grids, buckets and scales.

Events are the catalogue rows with repeated deliveries removed; a repeated event id is an exact copy, so the
de-duplication shuffles on the id only.  Years and dates are taken in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scales import (first_letter_upper, linear_position, log_bucket, log_position,
                                     min_max_scale, sqrt_position, threshold_bucket)
from quarry.operators.records import latest_at_least
from quarry.operators.relational import column_extents, conditional_share, count_rows
from quarry.operators.reshape import pivot_with_total, unpivot_series
from quarry.sources.tables import read_table

BAND_COLUMNS = ("band_8_plus", "band_7", "band_6", "band_5")
SERIES_COLUMNS = BAND_COLUMNS + ("estimated_deaths",)
PIVOT_YEARS = tuple(range(2010, 2016))
# Yearly event-count cut points for the province labels, and the labels of the ranges they bound.
BAND_BOUNDS = (10, 100, 500)
BAND_LABELS = ("0-9", "10-99", "100-499", "500+")


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "quake_events").dropDuplicates(["event_id"])


def yearly_band_series(ev: DataFrame) -> DataFrame:
    m = F.col("magnitude")
    return ev.groupBy(F.year("ts").alias("year")).agg(
        F.count_if(m >= 8.0).alias("band_8_plus"),
        F.count_if((m >= 7.0) & (m < 8.0)).alias("band_7"),
        F.count_if((m >= 6.0) & (m < 7.0)).alias("band_6"),
        F.count_if((m >= 5.0) & (m < 6.0)).alias("band_5"),
        F.coalesce(F.sum("deaths"), F.lit(0)).cast("bigint").alias("estimated_deaths"),
    )


def quake_yearly_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per year: event counts per magnitude band and the reported deaths."""
    return yearly_band_series(events(spark, data_dir)).orderBy("year")


def series_long(wide: DataFrame, columns=SERIES_COLUMNS) -> DataFrame:
    return unpivot_series(wide, ["year"], columns)


def quake_series_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearly band series as ``(year, series, value)`` rows."""
    return series_long(yearly_band_series(events(spark, data_dir)))


def quake_state_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per province and region, one column per year 2010-2015, and their total."""
    ev = events(spark, data_dir).select(
        "state", first_letter_upper(F.col("region")).alias("region"), F.year("ts").alias("year"))
    return pivot_with_total(ev, ["state", "region"], "year", PIVOT_YEARS, prefix="y")


def quake_heatmap_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse ``(date, bucket, count)`` cells: events per UTC day and whole-magnitude bucket."""
    ev = events(spark, data_dir).where(F.col("magnitude").isNotNull())
    cells = ev.select(F.to_date("ts").alias("date"), F.floor("magnitude").cast("int").alias("bucket"))
    return count_rows(cells, ["date", "bucket"], "count")


def latest_region(ev: DataFrame) -> DataFrame:
    """Province to its most recent non-NULL trimmed region (latest ts, then the greater region)."""
    r = ev.select("state", "ts", F.trim("region").alias("region")).where(F.col("region").isNotNull())
    return r.groupBy("state").agg(F.max_by("region", F.struct("ts", "region")).alias("region"))


def quake_state_log_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province: events, the base-3 colour bucket of the count, and the region from the lookup.

    The count and the latest-region lookup come out of one aggregate over the de-duplicated events; rows
    without a region carry a NULL ordering key, which ``max_by`` skips.
    """
    ev = events(spark, data_dir)
    r = F.trim("region")
    out = ev.groupBy("state").agg(
        F.count(F.lit(1)).alias("events"),
        F.max_by(r, F.when(r.isNotNull(), F.struct(F.col("ts"), r))).alias("region"))
    return out.select("state", "region", "events", log_bucket(F.col("events"), 3).alias("bucket"))


def quake_state_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and year: events and the label of the count range (cut at 10, 100 and 500)."""
    ev = events(spark, data_dir).select("state", F.year("ts").alias("year"))
    counts = count_rows(ev, ["state", "year"], "events")
    return counts.withColumn("band", threshold_bucket(F.col("events"), BAND_BOUNDS, BAND_LABELS))


def quake_deaths_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly deaths with a radius in [5, 20] scaled by the column's own extent."""
    wide = yearly_band_series(events(spark, data_dir)).select("year", "estimated_deaths")
    ext = wide.agg(F.min("estimated_deaths").alias("lo"), F.max("estimated_deaths").alias("hi"))
    radius = min_max_scale(F.col("estimated_deaths"), F.col("lo"), F.col("hi"), 5.0, 20.0)
    return wide.crossJoin(F.broadcast(ext)).select("year", "estimated_deaths", radius.alias("radius"))


def quake_series_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Band series on shared linear, square-root and log scales, as positions from 0 to 1."""
    long = series_long(yearly_band_series(events(spark, data_dir)), BAND_COLUMNS)
    m = long.agg(F.max("value").cast("double").alias("m"))
    v, mm = F.col("value").cast("double"), F.col("m")
    return long.crossJoin(F.broadcast(m)).select(
        "year", "series", linear_position(v, mm).alias("linear"), sqrt_position(v, mm).alias("sqrt"),
        log_position(v, mm).alias("log"))


def quake_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum of magnitude, depth and deaths, plus the extremes across the three."""
    return column_extents(events(spark, data_dir), ["magnitude", "depth_km", "deaths"])


def quake_death_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year, the percentage of reported deaths caused by events of magnitude 7 or more."""
    ev = events(spark, data_dir).withColumn("year", F.year("ts"))
    m = F.col("magnitude")
    return conditional_share(ev, ["year"], "deaths", m >= 7.0, m.isNotNull())


def quake_strongest_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every quake, the last one before it in its province that was as strong; none makes it the strongest on record."""
    ev = events(spark, data_dir).where(F.col("magnitude").isNotNull())
    found = latest_at_least(ev, "state", ["ts", "event_id"], "magnitude")
    return found.select("event_id", "state", "ts", "magnitude", "since_event_id", "since_ts").withColumnRenamed("since_event_id", "since_id")


# DuckDB SQL stating what the quake jobs return; the tests compare each job with it.
_EVENTS = "(SELECT DISTINCT * FROM quake_events)"
_YEARLY = f"""
SELECT CAST(year(ts) AS INTEGER) AS year,
  COUNT(*) FILTER (WHERE magnitude >= 8.0) AS band_8_plus,
  COUNT(*) FILTER (WHERE magnitude >= 7.0 AND magnitude < 8.0) AS band_7,
  COUNT(*) FILTER (WHERE magnitude >= 6.0 AND magnitude < 7.0) AS band_6,
  COUNT(*) FILTER (WHERE magnitude >= 5.0 AND magnitude < 6.0) AS band_5,
  COALESCE(SUM(deaths), 0)::BIGINT AS estimated_deaths
FROM {_EVENTS} GROUP BY 1
"""
QUAKE_YEARLY_BAND_SERIES_SQL = _YEARLY + " ORDER BY year"

QUAKE_SERIES_LONG_SQL = f"""
UNPIVOT ({_YEARLY}) ON band_8_plus, band_7, band_6, band_5, estimated_deaths INTO NAME series VALUE value
"""

QUAKE_STATE_YEAR_PIVOT_SQL = f"""
WITH e AS (SELECT state,
  CASE WHEN region IS NULL THEN NULL ELSE upper(substr(trim(region), 1, 1)) || substr(trim(region), 2) END AS region,
  year(ts) AS y FROM {_EVENTS})
SELECT state, region,
  COUNT(*) FILTER (WHERE y = 2010) AS y2010, COUNT(*) FILTER (WHERE y = 2011) AS y2011,
  COUNT(*) FILTER (WHERE y = 2012) AS y2012, COUNT(*) FILTER (WHERE y = 2013) AS y2013,
  COUNT(*) FILTER (WHERE y = 2014) AS y2014, COUNT(*) FILTER (WHERE y = 2015) AS y2015,
  COUNT(*) FILTER (WHERE y BETWEEN 2010 AND 2015) AS total
FROM e GROUP BY state, region
"""

QUAKE_HEATMAP_GRID_SQL = f"""
SELECT CAST(ts AS DATE) AS date, CAST(floor(magnitude) AS INTEGER) AS bucket, COUNT(*) AS count
FROM {_EVENTS} WHERE magnitude IS NOT NULL GROUP BY 1, 2
"""

QUAKE_STATE_LOG_BUCKETS_SQL = f"""
WITH c AS (SELECT state, COUNT(*) AS events FROM {_EVENTS} GROUP BY state),
r AS (SELECT state, arg_max(trim(region), (ts, trim(region))) AS region FROM {_EVENTS}
      WHERE region IS NOT NULL GROUP BY state),
p AS (SELECT range AS k, CAST(pow(3, range) AS BIGINT) AS p FROM range(0, 40))
SELECT c.state, r.region, c.events,
  CAST((SELECT max(k) FROM p WHERE p.p <= c.events + 1) AS INTEGER) AS bucket
FROM c LEFT JOIN r ON c.state = r.state
"""

QUAKE_STATE_BANDS_SQL = f"""
SELECT state, CAST(year(ts) AS INTEGER) AS year, COUNT(*) AS events,
  CASE WHEN COUNT(*) < 10 THEN '0-9' WHEN COUNT(*) < 100 THEN '10-99' WHEN COUNT(*) < 500 THEN '100-499'
       ELSE '500+' END AS band
FROM {_EVENTS} GROUP BY 1, 2
"""

QUAKE_DEATHS_SCALED_SQL = f"""
WITH y AS ({_YEARLY}), e AS (SELECT min(estimated_deaths) AS lo, max(estimated_deaths) AS hi FROM y)
SELECT year, estimated_deaths,
  CASE WHEN hi <> lo THEN 5 + 15 * (estimated_deaths - lo)::DOUBLE / (hi - lo) END AS radius
FROM y, e
"""

QUAKE_SERIES_SCALED_SQL = f"""
WITH l AS (UNPIVOT ({_YEARLY}) ON band_8_plus, band_7, band_6, band_5 INTO NAME series VALUE value),
m AS (SELECT max(value)::DOUBLE AS m FROM l)
SELECT year, series,
  CASE WHEN m <> 0 THEN value / m END AS linear,
  CASE WHEN m <> 0 THEN sqrt(value / m) END AS sqrt,
  CASE WHEN m <> 0 AND m <> 1 THEN ln(greatest(value, 1)) / ln(m) END AS log
FROM l, m
"""

QUAKE_EXTENTS_SQL = f"""
WITH e AS (SELECT min(magnitude)::DOUBLE a1, max(magnitude)::DOUBLE b1, min(depth_km)::DOUBLE a2,
                  max(depth_km)::DOUBLE b2, min(deaths)::DOUBLE a3, max(deaths)::DOUBLE b3 FROM {_EVENTS})
SELECT 'magnitude' AS measure, a1 AS min_value, b1 AS max_value FROM e
UNION ALL SELECT 'depth_km', a2, b2 FROM e
UNION ALL SELECT 'deaths', a3, b3 FROM e
UNION ALL SELECT 'all', least(a1, a2, a3), greatest(b1, b2, b3) FROM e
"""

QUAKE_DEATH_SHARE_SQL = f"""
SELECT CAST(year(ts) AS INTEGER) AS year,
  CASE WHEN SUM(deaths) FILTER (WHERE magnitude IS NOT NULL) > 0
       THEN 100.0 * COALESCE(SUM(deaths) FILTER (WHERE magnitude >= 7.0), 0)
            / SUM(deaths) FILTER (WHERE magnitude IS NOT NULL) END AS share
FROM {_EVENTS} GROUP BY 1
"""

QUAKE_STRONGEST_SINCE_SQL = f"""
WITH e AS (SELECT * FROM {_EVENTS} WHERE magnitude IS NOT NULL),
p AS (SELECT a.event_id, max({{'ts': b.ts, 'id': b.event_id}}) AS since
      FROM e a JOIN e b ON a.state = b.state AND b.magnitude >= a.magnitude AND (b.ts, b.event_id) < (a.ts, a.event_id)
      GROUP BY a.event_id)
SELECT event_id, state, ts, magnitude, since.id AS since_id, since.ts AS since_ts FROM e LEFT JOIN p USING (event_id)
"""
