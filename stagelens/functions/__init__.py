"""Column expressions shared by every operator (all JVM-side, no UDFs)."""

from stagelens.functions.columns import (
    blank_to_null,
    count_nulls,
    is_finite_number_text,
    mean,
    mean_over,
    parse_day,
    parse_iso_date,
    parse_number,
    parse_stage,
    round_half_away,
    safe_pct,
    season_label,
    strip_ws,
)

__all__ = [
    "blank_to_null",
    "count_nulls",
    "is_finite_number_text",
    "mean",
    "mean_over",
    "parse_day",
    "parse_iso_date",
    "parse_number",
    "parse_stage",
    "round_half_away",
    "safe_pct",
    "season_label",
    "strip_ws",
]
