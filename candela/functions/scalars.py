"""Scalar column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation; nothing calls back into Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as padding around tickers and numeric text.
BLANKS = " \t\r\n"
# A plain decimal: optional sign, digits, optional fraction.
PLAIN_DECIMAL = "^[+-]?[0-9]+(\\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_blanks(c) -> Column:
    """Remove spaces, tabs and line breaks at both ends of a string."""
    return F.btrim(_col(c), F.lit(BLANKS))


def normalize_symbol(c) -> Column:
    """Trim and upper-case a ticker; an empty result becomes NULL."""
    return F.nullif(F.upper(strip_blanks(c)), F.lit(""))


def parse_decimal(c) -> Column:
    """Parse text as a double when it is a plain decimal, else NULL.

    ``'NaN'``, ``'1,000'``, ``'--'``, empty strings and NULL all give NULL, so no
    NaN ever enters the bars.
    """
    text = strip_blanks(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def parse_whole(c) -> Column:
    """Parse a plain decimal and keep it only if it is a whole number (as bigint)."""
    value = parse_decimal(c)
    return F.when(value == F.floor(value), value.try_cast("bigint"))


def round_half_up(c, places: int = 2) -> Column:
    """Round half away from zero on the decimal value, as money is shown."""
    return F.round(_col(c), places)


def calendar_columns(date_col="date") -> dict[str, Column]:
    """Weekday with Monday = 0, month, and a flag for days after the 25th."""
    d = _col(date_col)
    return {
        "day_of_week": F.weekday(d).cast("int"),
        "month": F.month(d).cast("int"),
        "end_of_month": (F.dayofmonth(d) > 25).cast("int"),
    }


def macd_action(macd, signal) -> Column:
    """'BUY' when MACD is above its signal line, 'SELL' otherwise (ties sell).

    A level test, not a crossover; NULL when either input is NULL.
    """
    m, s = _col(macd), _col(signal)
    return F.when(m > s, F.lit("BUY")).when(m <= s, F.lit("SELL"))


def rsi_zone(rsi) -> Column:
    """OVERBOUGHT above 70, OVERSOLD below 30, NEUTRAL otherwise; NULL stays NULL."""
    r = _col(rsi)
    return (F.when(r.isNull(), F.lit(None).cast("string"))
            .when(r > 70, F.lit("OVERBOUGHT"))
            .when(r < 30, F.lit("OVERSOLD"))
            .otherwise(F.lit("NEUTRAL")))


def risk_class(volatility_annual) -> Column:
    """HIGH above 0.3 annual volatility, MEDIUM above 0.2, else LOW; NULL stays NULL."""
    v = _col(volatility_annual)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v > 0.3, F.lit("HIGH"))
            .when(v > 0.2, F.lit("MEDIUM"))
            .otherwise(F.lit("LOW")))


def sector_band(performance) -> Column:
    """green above 0 percent, red below -5 percent, yellow in between."""
    p = _col(performance)
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p > 0, F.lit("green"))
            .when(p < -5, F.lit("red"))
            .otherwise(F.lit("yellow")))


def forecast_direction(change) -> Column:
    """'UP' when the predicted change is positive, else 'DOWN'."""
    c = _col(change)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c > 0, F.lit("UP")).otherwise(F.lit("DOWN"))
