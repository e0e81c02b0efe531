"""Column-level helpers: every function returns a Spark ``Column`` expression."""

from candela.functions.scalars import (
    calendar_columns,
    forecast_direction,
    macd_action,
    normalize_symbol,
    parse_decimal,
    parse_whole,
    risk_class,
    round_half_up,
    rsi_zone,
    sector_band,
    strip_blanks,
)

__all__ = [
    "calendar_columns", "forecast_direction", "macd_action", "normalize_symbol",
    "parse_decimal", "parse_whole", "risk_class", "round_half_up", "rsi_zone",
    "sector_band", "strip_blanks",
]
