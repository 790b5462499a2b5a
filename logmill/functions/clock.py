"""A per-row Python formatter for CLF clock text, for use with ``apply_scalar_udf``.

The native :func:`logmill.functions.fields.clf_time` is the production path;
this helper gives the same answer in plain Python and exists so a Python
function can be checked against it.
"""

from __future__ import annotations

from logmill.functions import patterns as P

_DAYS_IN_MONTH = (31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)


def _leap(year: int) -> bool:
    return year % 4 == 0 and (year % 100 != 0 or year % 400 == 0)


def format_clf_time(text: str | None) -> str | None:
    """``'dd/Mon/yyyy:HH:mm:ss +hhmm'`` to ``'yyyy-MM-dd HH:mm:ss'``, or None when unusable."""
    if not text or len(text) < 20:
        return None
    part = {
        name: text[pos[0] - 1 : pos[0] - 1 + pos[1]]
        for name, pos in (("d", P.DAY_POS), ("y", P.YEAR_POS), ("H", P.HOUR_POS), ("M", P.MINUTE_POS), ("S", P.SECOND_POS))
    }
    if not all(v.isascii() and v.isdigit() for v in part.values()):
        return None
    month_text = text[P.MONTH_POS[0] - 1 : P.MONTH_POS[0] - 1 + P.MONTH_POS[1]]
    if month_text not in P.MONTHS:
        return None
    month = P.MONTHS.index(month_text) + 1
    year, day = int(part["y"]), int(part["d"])
    hour, minute, second = int(part["H"]), int(part["M"]), int(part["S"])
    last_day = 29 if month == 2 and _leap(year) else _DAYS_IN_MONTH[month - 1]
    if not (1 <= day <= last_day and hour < 24 and minute < 60 and second < 60):
        return None
    return f"{year:04d}-{month:02d}-{day:02d} {hour:02d}:{minute:02d}:{second:02d}"
