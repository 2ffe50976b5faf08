"""Calendar bucketing as native Spark column expressions.

Every analysis buckets event times into periods. A period is keyed by its first
day (a ``DateType`` value) and shown with a text label. All expressions here are
built-in Catalyst expressions, so bucketing fuses with the scan inside
whole-stage codegen; nothing calls back into Python per row.

Grains
------
``d``    calendar day; the time of day is dropped.
``7d``   ISO week, keyed by its Monday, labelled ``<ISO year>-w<week, 2 digits>``.
``28d``  four-week blocks of the ISO year: weeks 1-3, 4-7, ..., 48-51, 52-53,
         keyed by the Monday that starts the block, labelled
         ``<ISO year>-28d-<week div 4 + 1>``. With ``origin=<a Monday>`` the
         blocks are instead fixed 28-day runs counted from that Monday and are
         labelled by their start date.
``m``    calendar month, labelled ``yyyy-MM``.
``q``    calendar quarter, labelled ``<year>-q<1-4>``. With
         ``quarters="shifted"`` the blocks start in January, March, June,
         September and December (Jan-Feb, Mar-May, Jun-Aug, Sep-Nov, Dec) and
         the label uses the calendar quarter of the block's first day.
``w``    week of the month (days 1-7, 8-14, 15-21, 22-27, 28 onward). This is a
         label only; it has no period start, so the analyses reject it.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Grain codes accepted by the analyses, in lower case.
ANALYSIS_GRAINS = ("d", "7d", "28d", "m", "q")
# Grain codes that only have a label.
LABEL_ONLY_GRAINS = ("w",)


@dataclass(frozen=True)
class Grain:
    """A period grain and its options.

    ``code`` is one of ``d``, ``7d``, ``28d``, ``m``, ``q`` (any case).
    ``quarters`` is ``"calendar"`` or ``"shifted"`` and only matters for ``q``.
    ``origin`` is a Monday; when set with ``28d`` the blocks are fixed 28-day
    runs counted from it.
    """

    code: str = "m"
    quarters: str = "calendar"
    origin: dt.date | None = None

    def __post_init__(self) -> None:
        code = self.code.lower()
        object.__setattr__(self, "code", code)
        if code in LABEL_ONLY_GRAINS:
            raise ValueError(
                f"grain {code!r} only labels dates and has no period start; "
                f"use one of {ANALYSIS_GRAINS}"
            )
        if code not in ANALYSIS_GRAINS:
            raise ValueError(f"unknown grain {self.code!r}; use one of {ANALYSIS_GRAINS}")
        if self.quarters not in ("calendar", "shifted"):
            raise ValueError("quarters must be 'calendar' or 'shifted'")
        if self.origin is not None:
            if code != "28d":
                raise ValueError("origin only applies to the 28d grain")
            if self.origin.weekday() != 0:
                raise ValueError("the 28d origin must be a Monday")

    @property
    def compound_name(self) -> str:
        """Grain text used in compound growth column names, e.g. ``M`` or ``7D``."""
        return self.code.upper()

    def start(self, when: Column) -> Column:
        """First day of the period holding ``when`` (date or timestamp)."""
        return period_start(when, self)

    def label(self, start: Column) -> Column:
        """Label of the period that starts on ``start``."""
        return period_label(start, self)


def as_grain(grain: Grain | str) -> Grain:
    return grain if isinstance(grain, Grain) else Grain(grain)


def _day(when: Column) -> Column:
    return F.to_date(when)


def iso_week(day: Column) -> Column:
    return F.weekofyear(day)


def iso_year(day: Column) -> Column:
    """ISO week-numbering year (the year that owns the date's ISO week)."""
    return F.extract(F.lit("YEAROFWEEK"), day)


def monday(day: Column) -> Column:
    """Monday of the ISO week holding ``day``; ``weekday`` counts Monday as 0."""
    return F.date_sub(day, F.weekday(day))


def bucket_day(when: Column) -> Column:
    return _day(when)


def bucket_week(when: Column) -> Column:
    return monday(_day(when))


def bucket_28d(when: Column) -> Column:
    """Monday of ISO week ``max(4 * (w div 4), 1)`` of the date's ISO year."""
    day = _day(when)
    week = iso_week(day)
    first_week = F.greatest(week - week % 4, F.lit(1))
    return F.date_sub(monday(day), (week - first_week) * 7)


def bucket_28d_fixed(when: Column, origin: dt.date) -> Column:
    """Start of the fixed 28-day block, counted from ``origin``, holding the date."""
    day = _day(when)
    return F.date_sub(day, F.pmod(F.datediff(day, F.lit(origin)), F.lit(28)))


def bucket_month(when: Column) -> Column:
    return F.trunc(_day(when), "month")


def bucket_quarter(when: Column) -> Column:
    return F.trunc(_day(when), "quarter")


def bucket_quarter_shifted(when: Column) -> Column:
    """Blocks starting in month ``max(3 * (m div 3), 1)``: Jan, Mar, Jun, Sep, Dec."""
    day = _day(when)
    month = F.month(day)
    return F.make_date(F.year(day), F.greatest(month - month % 3, F.lit(1)), F.lit(1))


def period_start(when: Column, grain: Grain | str) -> Column:
    g = as_grain(grain)
    if g.code == "d":
        return bucket_day(when)
    if g.code == "7d":
        return bucket_week(when)
    if g.code == "28d":
        return bucket_28d(when) if g.origin is None else bucket_28d_fixed(when, g.origin)
    if g.code == "m":
        return bucket_month(when)
    if g.quarters == "shifted":
        return bucket_quarter_shifted(when)
    return bucket_quarter(when)


def label_day(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM-dd")


def label_week(day: Column) -> Column:
    return F.format_string("%d-w%02d", iso_year(day), iso_week(day))


def label_28d(day: Column) -> Column:
    return F.format_string("%d-28d-%d", iso_year(day), F.floor(iso_week(day) / 4) + 1)


def label_month(day: Column) -> Column:
    return F.date_format(day, "yyyy-MM")


def label_quarter(day: Column) -> Column:
    return F.format_string("%d-q%d", F.year(day), F.quarter(day))


def label_week_of_month(when: Column) -> Column:
    """``yyyy-MM-w<n>``: n is 1 for days 1-7, 2 for 8-14, 3 for 15-21, 4 for 22-27, 5 after."""
    day = _day(when)
    dom = F.dayofmonth(day)
    week = F.when(dom >= 28, F.lit(5)).otherwise(F.floor((dom + 6) / 7))
    return F.format_string("%s-w%d", F.date_format(day, "yyyy-MM"), week)


def period_label(start: Column, grain: Grain | str) -> Column:
    """Label of a period given its first day.

    Labels are for display only: several periods can share one (shifted
    quarters), and ``28d`` labels do not sort as strings. Key on the start.
    """
    g = as_grain(grain)
    day = _day(start)
    if g.code == "d":
        return label_day(day)
    if g.code == "7d":
        return label_week(day)
    if g.code == "28d":
        return label_28d(day) if g.origin is None else label_day(day)
    if g.code == "m":
        return label_month(day)
    return label_quarter(day)


def calendar_days(first: Column, last: Column) -> Column:
    """Array of every date from ``first`` to ``last`` inclusive."""
    return F.sequence(first, last, F.expr("INTERVAL 1 DAY"))
