"""The station-day fact stated in SQL (DuckDB dialect), as an independent check.

``STATION_DAILY_SQL`` states the same rules as :func:`stagelens.sources.feed.build_station_daily`
over the raw tables registered as views under their own names.  Other SQL
checks build on it through ``FACT_CTE``.
"""

# The fact as common table expressions: ``fact`` is the final one.
FACT_CTE = r"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY source_file, line_no ORDER BY received_at DESC) AS rn
    FROM aq_daily_feed
),
latest AS (SELECT * FROM ranked WHERE rn = 1),
reg AS (SELECT DISTINCT file_token, station_id, station_name FROM monitor_stations),
named AS (
    SELECT
        l.*,
        CASE WHEN regexp_matches(source_file, '^raw_data_data_(.+),_(.+?)_-_(.+?)_1D(_22)?\.csv$')
             THEN regexp_extract(source_file, '^raw_data_data_(.+),_(.+?)_-_(.+?)_1D(_22)?\.csv$', 1) END AS tok,
        CASE WHEN regexp_matches(source_file, '^raw_data_data_(.+),_(.+?)_-_(.+?)_1D(_22)?\.csv$')
             THEN CASE WHEN regexp_extract(source_file, '^raw_data_data_(.+),_(.+?)_-_(.+?)_1D(_22)?\.csv$', 4) = '_22'
                       THEN 2022 ELSE 2023 END END AS file_year,
        regexp_replace(reading_ts, '^\s+|\s+$', '', 'g') AS ts
    FROM latest l
),
typed AS (
    SELECT
        r.station_id,
        r.station_name,
        CAST(n.file_year AS INTEGER) AS year,
        CASE
            WHEN regexp_matches(n.ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(n.ts, '%Y-%m-%d') AS DATE)
            WHEN regexp_matches(n.ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$')
                THEN CAST(try_strptime(n.ts, '%Y-%m-%d %H:%M:%S') AS DATE)
        END AS date,
        {measures},
        n.source_file
    FROM named n
    LEFT JOIN reg r ON r.file_token = n.tok
),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY station_id, date) AS n_same
    FROM typed
    WHERE station_id IS NOT NULL AND date IS NOT NULL
),
fact AS (
    SELECT station_id, station_name, year, date, pm25_ugm3, pm10_ugm3, air_temp_c, rh_pct,
           wind_speed_ms, wind_dir_deg, source_file
    FROM counted WHERE n_same = 1
)
"""

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _measure(col: str) -> str:
    t = f"regexp_replace(n.{col}, '^\\s+|\\s+$', '', 'g')"
    return (
        f"CASE WHEN regexp_matches({t}, '{_NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN TRY_CAST({t} AS DOUBLE) END AS {col}"
    )


FACT_CTE = FACT_CTE.replace(
    "{measures}",
    ",\n        ".join(
        _measure(c) for c in ("pm25_ugm3", "pm10_ugm3", "air_temp_c", "rh_pct", "wind_speed_ms", "wind_dir_deg")
    ),
)

STATION_DAILY_SQL = FACT_CTE + "SELECT * FROM fact"
