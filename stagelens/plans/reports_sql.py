"""The prepared reports and the tables under them, stated in SQL (DuckDB dialect).

These statements are an independent check of the Spark plans: they are written
from the same rules but with correlated subqueries and band joins, the way a
single-machine database would answer them.  They run over the raw tables
registered as views under their own names.
"""

from stagelens.sources.feed_sql import FACT_CTE


def _trim(expr: str) -> str:
    return f"regexp_replace({expr}, '^\\s+|\\s+$', '', 'g')"


def _rnd(expr: str, digits: int) -> str:
    """Half away from zero, after taking the double to ten decimals."""
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38,10)), {digits}) AS DOUBLE)"


_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _stage(col: str) -> str:
    t = _trim(col)
    return (
        f"CASE WHEN regexp_matches({t}, '{_NUMBER}') AND isfinite(TRY_CAST({t} AS DOUBLE)) "
        f"THEN CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END"
    )


def _iso_date(col: str) -> str:
    t = _trim(col)
    return f"CASE WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END"


def _text(col: str) -> str:
    return f"nullif({_trim(col)}, '')"


# Verified events, typed; then the fixed-list calendar, the in-season stage
# (correlated latest-event subquery), the typed registry and the enriched panel.
_BASE = (
    FACT_CTE
    + f""",
ev_rows AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY row_no ORDER BY row_no) AS copy_no FROM stage_orders
    ) WHERE copy_no = 1 AND {_trim('verified')} = 'Yes'
),
ev AS (
    SELECT {_text('event_id')} AS event_id, {_iso_date('order_date')} AS order_date,
           {_iso_date('effective_date')} AS effective_date, {_text('season')} AS season,
           {_text('action_type')} AS action_type, {_stage('stage_from')} AS stage_from,
           {_stage('stage_to')} AS stage_to, {_text('event_direction')} AS event_direction,
           CAST(row_no AS INTEGER) AS row_no
    FROM ev_rows
),
cal AS (
    SELECT date, year(date) AS year, month(date) AS month, strftime(date, '%Y-%m') AS year_month,
           dayofweek(date) AS dow,
           CASE WHEN date BETWEEN DATE '2022-10-01' AND DATE '2023-02-28' THEN '2022-23'
                WHEN date BETWEEN DATE '2023-10-01' AND DATE '2024-02-29' THEN '2023-24' END AS policy_season
    FROM (SELECT DISTINCT date FROM fact)
),
ss AS (
    SELECT c.date, c.policy_season AS season,
           coalesce((SELECT e.stage_to FROM ev e
                     WHERE e.season = c.policy_season AND e.effective_date <= c.date
                     ORDER BY e.effective_date DESC, e.row_no DESC LIMIT 1), 0) AS active_stage
    FROM cal c WHERE c.policy_season IS NOT NULL
),
stn AS (
    SELECT station_id, any_value({_text('geographic_role')}) AS geographic_role,
           any_value(station_name) AS station_name, any_value({_text('city')}) AS city
    FROM monitor_stations GROUP BY station_id
),
enr AS (
    SELECT f.station_id, f.station_name, r.geographic_role, f.date, c.year, c.month, c.year_month, c.dow,
           c.policy_season AS season, CASE WHEN c.policy_season IS NULL THEN 0 ELSE 1 END AS is_policy_season,
           s.active_stage, f.pm25_ugm3, f.pm10_ugm3, f.air_temp_c, f.rh_pct, f.wind_speed_ms, f.wind_dir_deg
    FROM fact f
    JOIN stn r ON r.station_id = f.station_id
    JOIN cal c ON c.date = f.date
    LEFT JOIN ss s ON s.date = f.date
),
win AS (
    SELECT e.event_id, e.row_no, e.season, e.effective_date, e.stage_from, e.stage_to, e.event_direction,
           f.station_id, f.date, CAST(f.date - e.effective_date AS INTEGER) AS rel_day, f.pm25_ugm3
    FROM ev e JOIN fact f ON abs(f.date - e.effective_date) <= 30
    WHERE e.effective_date IS NOT NULL
)
"""
)

SEASON_STATE_SQL = _BASE + "SELECT date, season, active_stage FROM ss"

ENRICHED_PANEL_SQL = _BASE + "SELECT * FROM enr"

STATION_SUMMARY_SQL = (
    _BASE
    + f"""
SELECT f.station_id, r.station_name, count(*) AS n_station_days, count(f.pm25_ugm3) AS n_pm25_obs,
       {_rnd('100.0 * count(f.pm25_ugm3) / count(*)', 1)} AS pm25_completeness_pct,
       {_rnd('CAST(avg(CAST(f.pm25_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm25_mean, {_rnd('min(f.pm25_ugm3)', 1)} AS pm25_min,
       {_rnd('max(f.pm25_ugm3)', 1)} AS pm25_max, {_rnd('CAST(avg(CAST(f.pm10_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm10_mean,
       {_rnd('CAST(avg(CAST(f.air_temp_c AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS temp_mean_c, {_rnd('CAST(avg(CAST(f.rh_pct AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS rh_mean_pct,
       {_rnd('CAST(avg(CAST(f.wind_speed_ms AS DECIMAL(30,10))) AS DOUBLE)', 2)} AS wind_mean_ms
FROM fact f JOIN stn r ON r.station_id = f.station_id
GROUP BY f.station_id, r.station_name
"""
)

MISSINGNESS_SQL = (
    _BASE
    + "SELECT station_id, year, count(*) AS n_days, "
    + ", ".join(
        f"{_rnd(f'100.0 * (count(*) - count({m})) / count(*)', 2)} AS {n}"
        for m, n in (
            ("pm25_ugm3", "pm25_null_pct"),
            ("pm10_ugm3", "pm10_null_pct"),
            ("air_temp_c", "temp_null_pct"),
            ("rh_pct", "rh_null_pct"),
            ("wind_speed_ms", "wind_speed_null_pct"),
            ("wind_dir_deg", "wind_dir_null_pct"),
        )
    )
    + " FROM fact GROUP BY station_id, year"
)

MONTHLY_PM25_SQL = (
    _BASE
    + f"""
SELECT station_id, year_month, any_value(season) AS season, any_value(is_policy_season) AS is_policy_season,
       count(pm25_ugm3) AS n_obs, {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm25_mean
FROM enr GROUP BY station_id, year_month
"""
)

STATION_RANKINGS_SQL = (
    _BASE
    + f"""
SELECT season, station_id, station_name, n_obs, pm25_mean,
       CAST(rank() OVER (PARTITION BY season ORDER BY pm25_mean DESC NULLS LAST) AS INTEGER) AS rank_dirtiest
FROM (
    SELECT season, station_id, station_name, count(pm25_ugm3) AS n_obs, {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm25_mean
    FROM enr WHERE season IS NOT NULL GROUP BY season, station_id, station_name
)
"""
)

STAGE_SUMMARY_SQL = (
    _BASE
    + f"""
SELECT active_stage, count(*) AS n_station_days, count(pm25_ugm3) AS n_pm25_obs,
       {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm25_mean, {_rnd('CAST(avg(CAST(pm10_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm10_mean,
       {_rnd('CAST(avg(CAST(wind_speed_ms AS DECIMAL(30,10))) AS DOUBLE)', 2)} AS wind_mean_ms, {_rnd('CAST(avg(CAST(air_temp_c AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS temp_mean_c,
       {_rnd('CAST(avg(CAST(rh_pct AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS rh_mean_pct
FROM enr WHERE is_policy_season = 1 GROUP BY active_stage
"""
)

STATION_VS_STAGE_SQL = (
    _BASE
    + f"""
SELECT station_id, active_stage, count(pm25_ugm3) AS n_obs, {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm25_mean
FROM enr WHERE is_policy_season = 1 GROUP BY station_id, active_stage
"""
)

WEATHER_SUMMARY_SQL = (
    _BASE
    + f"""
SELECT season, active_stage, count(*) AS n_station_days, count(wind_speed_ms) AS n_wind_obs,
       {_rnd('CAST(avg(CAST(wind_speed_ms AS DECIMAL(30,10))) AS DOUBLE)', 2)} AS wind_mean_ms, {_rnd('min(wind_speed_ms)', 2)} AS wind_min_ms,
       {_rnd('max(wind_speed_ms)', 2)} AS wind_max_ms, {_rnd('CAST(avg(CAST(air_temp_c AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS temp_mean_c,
       {_rnd('CAST(avg(CAST(rh_pct AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS rh_mean_pct
FROM enr WHERE is_policy_season = 1 GROUP BY season, active_stage
"""
)

SEASONAL_COMPARISON_SQL = (
    _BASE
    + f"""
SELECT station_id, season, count(pm25_ugm3) AS n_obs, {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm25_mean
FROM enr WHERE season IS NOT NULL AND month IN (10, 11, 12) GROUP BY station_id, season
"""
)

EXTREME_DAYS_SQL = (
    _BASE
    + f"""
SELECT station_id, season, count(pm25_ugm3) AS n_obs,
       count(*) FILTER (WHERE pm25_ugm3 > 60) AS days_gt_60,
       count(*) FILTER (WHERE pm25_ugm3 > 120) AS days_gt_120,
       count(*) FILTER (WHERE pm25_ugm3 > 250) AS days_gt_250,
       {_rnd('100.0 * count(*) FILTER (WHERE pm25_ugm3 > 120) / nullif(count(pm25_ugm3), 0)', 1)} AS pct_days_gt_120
FROM enr WHERE season IS NOT NULL GROUP BY station_id, season
"""
)

COVERAGE_MATRIX_SQL = (
    _BASE
    + f"""
SELECT station_id, year_month, count(*) AS calendar_days, count(pm25_ugm3) AS pm25_days,
       {_rnd('100.0 * count(pm25_ugm3) / count(*)', 0)} AS pm25_coverage_pct
FROM enr GROUP BY station_id, year_month
"""
)

DAILY_STATE_PANEL_SQL = (
    _BASE
    + """
SELECT s.date, s.season, s.active_stage,
       (SELECT count(*) FROM fact f WHERE f.date = s.date AND f.pm25_ugm3 IS NOT NULL) AS n_stations_pm25
FROM ss s
"""
)

ROLLING_PM25_SQL = (
    _BASE
    + f"""
SELECT station_id, date, pm25_ugm3,
       {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) OVER w7 AS DOUBLE)', 1)} AS pm25_roll7,
       {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) OVER w30 AS DOUBLE)', 1)} AS pm25_roll30,
       count(pm25_ugm3) OVER w7 AS n_obs_7, count(pm25_ugm3) OVER w30 AS n_obs_30
FROM fact
WINDOW w7 AS (PARTITION BY station_id ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW),
       w30 AS (PARTITION BY station_id ORDER BY date RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW)
"""
)

WORST_DAYS_SQL = (
    _BASE
    + """
SELECT station_id, date, pm25_ugm3, rank FROM (
    SELECT station_id, date, pm25_ugm3,
           CAST(rank() OVER (PARTITION BY station_id ORDER BY pm25_ugm3 DESC) AS INTEGER) AS rank
    FROM fact WHERE pm25_ugm3 IS NOT NULL
) WHERE rank <= 10
"""
)

STAGE_TRANSITIONS_SQL = (
    _BASE
    + """
SELECT event_id, row_no, season, effective_date, stage_from, stage_to, next_event_date,
       CAST(coalesce(next_event_date,
                     CASE season WHEN '2022-23' THEN DATE '2023-02-28' WHEN '2023-24' THEN DATE '2023-12-31' END)
            - effective_date AS INTEGER) AS days_stage_active
FROM (
    SELECT *, lead(effective_date) OVER (PARTITION BY season ORDER BY effective_date, row_no) AS next_event_date
    FROM ev WHERE effective_date IS NOT NULL
)
"""
)

BEFORE_AFTER_SQL = (
    _BASE
    + f"""
SELECT event_id, row_no, event_direction, stage_from, stage_to, station_id,
       {_rnd('b', 1)} AS pm25_before, {_rnd('a', 1)} AS pm25_after, {_rnd('a - b', 1)} AS pm25_delta
FROM (
    SELECT event_id, row_no, event_direction, stage_from, stage_to, station_id,
           CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) FILTER (WHERE rel_day BETWEEN -7 AND -1) AS DOUBLE) AS b,
           CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) FILTER (WHERE rel_day BETWEEN 1 AND 7) AS DOUBLE) AS a
    FROM win WHERE rel_day BETWEEN -7 AND 7
    GROUP BY event_id, row_no, event_direction, stage_from, stage_to, station_id
)
"""
)

BEFORE_AFTER_POOLED_SQL = (
    _BASE
    + f"""
SELECT event_id, row_no, event_direction, stage_from, stage_to, n_before, n_after,
       {_rnd('b', 1)} AS pm25_before, {_rnd('a', 1)} AS pm25_after, {_rnd('a - b', 1)} AS pm25_delta
FROM (
    SELECT event_id, row_no, event_direction, stage_from, stage_to,
           count(pm25_ugm3) FILTER (WHERE rel_day < 0) AS n_before,
           count(pm25_ugm3) FILTER (WHERE rel_day > 0) AS n_after,
           CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) FILTER (WHERE rel_day BETWEEN -7 AND -1) AS DOUBLE) AS b,
           CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) FILTER (WHERE rel_day BETWEEN 1 AND 7) AS DOUBLE) AS a
    FROM win WHERE rel_day BETWEEN -7 AND 7
    GROUP BY event_id, row_no, event_direction, stage_from, stage_to
)
"""
)

EVENT_WINDOW_SERIES_SQL = (
    _BASE
    + f"""
SELECT event_id, row_no, rel_day, count(pm25_ugm3) AS n_stations_reporting,
       {_rnd('CAST(avg(CAST(pm25_ugm3 AS DECIMAL(30,10))) AS DOUBLE)', 1)} AS pm25_mean_across_stations
FROM win WHERE rel_day BETWEEN -14 AND 14 GROUP BY event_id, row_no, rel_day
"""
)

# Query name -> SQL statement of what it returns.
REPORT_SQL = {
    "season_state": SEASON_STATE_SQL,
    "enriched_panel": ENRICHED_PANEL_SQL,
    "station_summary": STATION_SUMMARY_SQL,
    "missingness": MISSINGNESS_SQL,
    "monthly_pm25": MONTHLY_PM25_SQL,
    "station_rankings": STATION_RANKINGS_SQL,
    "stage_summary": STAGE_SUMMARY_SQL,
    "station_vs_stage": STATION_VS_STAGE_SQL,
    "weather_summary": WEATHER_SUMMARY_SQL,
    "seasonal_comparison": SEASONAL_COMPARISON_SQL,
    "extreme_days": EXTREME_DAYS_SQL,
    "coverage_matrix": COVERAGE_MATRIX_SQL,
    "daily_state_panel": DAILY_STATE_PANEL_SQL,
    "rolling_pm25": ROLLING_PM25_SQL,
    "worst_days": WORST_DAYS_SQL,
    "stage_transitions": STAGE_TRANSITIONS_SQL,
    "before_after": BEFORE_AFTER_SQL,
    "before_after_pooled": BEFORE_AFTER_POOLED_SQL,
    "event_window_series": EVENT_WINDOW_SERIES_SQL,
}
