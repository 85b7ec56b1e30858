"""The daily policy state stated in SQL (DuckDB dialect), as an independent check.

Unlike :func:`stagelens.operators.state.daily_state`, which carries the latest
event forward with an ordered window, this statement joins every day to all
same-season events on or before it and picks the latest, as a band join would.
"""

from stagelens.plans.reports_sql import _BASE

DAILY_STATE_SQL = (
    _BASE
    + """,
days AS (
    SELECT CAST(d AS DATE) AS date FROM range(DATE '2022-01-01', DATE '2024-01-01', INTERVAL 1 DAY) t(d)
),
labelled AS (
    SELECT date,
           CASE WHEN month(date) >= 10 THEN printf('%d-%02d', year(date), (year(date) + 1) % 100)
                WHEN month(date) <= 2 THEN printf('%d-%02d', year(date) - 1, year(date) % 100) END AS season
    FROM days
),
past AS (
    SELECT l.date, e.stage_to, e.effective_date,
           row_number() OVER (PARTITION BY l.date ORDER BY e.effective_date DESC, e.row_no DESC) AS k
    FROM labelled l JOIN ev e ON e.season = l.season AND e.effective_date <= l.date
),
nxt AS (
    SELECT l.date, min(e.effective_date) AS next_date
    FROM labelled l JOIN ev e ON e.season = l.season AND e.effective_date > l.date
    GROUP BY l.date
),
eday AS (
    SELECT effective_date AS date, arg_min(event_id, row_no) AS event_id
    FROM ev WHERE effective_date IS NOT NULL GROUP BY effective_date
)
SELECT l.date,
       CAST(CASE WHEN l.season IS NULL THEN 0 ELSE coalesce(p.stage_to, 0) END AS INTEGER) AS policy_stage,
       l.season,
       d.event_id AS active_event_id,
       CAST(CASE WHEN d.date IS NULL THEN 0 ELSE 1 END AS INTEGER) AS is_event_day,
       CAST(CASE WHEN p.effective_date < l.date THEN l.date - p.effective_date
                 WHEN d.date IS NOT NULL THEN 0 END AS INTEGER) AS days_since_last_change,
       CAST(n.next_date - l.date AS INTEGER) AS days_until_next_change
FROM labelled l
LEFT JOIN past p ON p.date = l.date AND p.k = 1
LEFT JOIN nxt n ON n.date = l.date
LEFT JOIN eday d ON d.date = l.date
"""
)
