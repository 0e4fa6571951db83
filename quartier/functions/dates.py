"""Calendar expressions: parsing, labels, period ends and window bounds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case French month names, January to December, as printed in
# French date labels.
FRENCH_MONTHS = ["janvier", "février", "mars", "avril", "mai", "juin",
                 "juillet", "août", "septembre", "octobre", "novembre",
                 "décembre"]

PERIODS = ("month", "week")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c: Column | str) -> Column:
    """ISO ``yyyy-MM-dd`` text to a date; null when it is not a real date."""
    c = _col(c)
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def iso_date(c: Column | str) -> Column:
    """Date to ``yyyy-MM-dd`` text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def localized_date(c: Column | str, lang: Column | str) -> Column:
    """Display form of a date: ``01 avril 2018`` in French, else ``April 01, 2018``.

    ``lang`` is a column or a column name (use ``F.lit`` for a fixed
    language); the day is always two digits.
    """
    c, lang = _col(c), _col(lang)
    french = F.concat_ws(" ", F.date_format(c, "dd"),
                         F.element_at(F.array(*[F.lit(m) for m in FRENCH_MONTHS]),
                                      F.month(c)),
                         F.date_format(c, "yyyy"))
    english = F.date_format(c, "MMMM dd, yyyy")
    return F.when(c.isNull(), F.lit(None)).when(lang == "fr", french).otherwise(english)


def month_end(c: Column | str) -> Column:
    """Last day of the date's month."""
    return F.last_day(_col(c))


def week_end(c: Column | str) -> Column:
    """The Sunday on or after the date (weeks run Monday to Sunday)."""
    return F.next_day(F.date_sub(_col(c), 1), "SUN")


def period_end(c: Column | str, period: str) -> Column:
    """Label of the month or week holding the date: its last day."""
    if period == "month":
        return month_end(c)
    if period == "week":
        return week_end(c)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def month_cutoff(c: Column | str) -> Column:
    """The date itself when it ends its month, else the previous month end."""
    c = _col(c)
    return F.date_sub(F.trunc(F.date_add(c, 1), "month"), 1)


def months_spanned(first: Column | str, last: Column | str) -> Column:
    """Calendar months from the month of ``first`` to that of ``last``, both included."""
    return (F.months_between(F.trunc(_col(last), "month"),
                             F.trunc(_col(first), "month")) + 1).cast("bigint")


def weeks_spanned(first: Column | str, last: Column | str) -> Column:
    """Monday-to-Sunday weeks from the week of ``first`` to that of ``last``."""
    return (F.datediff(week_end(last), week_end(first)) / 7 + 1).cast("bigint")


def periods_spanned(first: Column | str, last: Column | str, period: str) -> Column:
    if period == "month":
        return months_spanned(first, last)
    if period == "week":
        return weeks_spanned(first, last)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


def recent_start(latest: Column | str, months: int) -> Column:
    """The ``months``-th first-of-month strictly before ``latest``.

    2018-04-15 with 3 months gives 2018-02-01; 2018-04-01 gives 2018-01-01.
    """
    if months < 1:
        raise ValueError("months must be at least 1")
    return F.add_months(F.trunc(F.date_sub(_col(latest), 1), "month"), 1 - months)


def prior_start(start: Column | str) -> Column:
    """One year before a window start."""
    return F.add_months(_col(start), -12)


def prior_end(prior_begin: Column | str, months: int) -> Column:
    """End of the year-earlier window: its start plus ``months`` months."""
    return F.add_months(_col(prior_begin), months)


def period_steps(first: Column | str, last: Column | str, period: str) -> Column:
    """Array of period keys from the period of ``first`` to that of ``last``.

    Keys are month starts for months (stepping over month starts, so a
    span that starts in February does not stay on the 28th) and Sundays
    for weeks; ``period_label`` turns a key into its period-end label.
    Empty when ``last`` precedes ``first``. No higher-order function is
    involved, so the bounds may be scalar subqueries.
    """
    first, last = _col(first), _col(last)
    if period == "month":
        lo, hi = F.trunc(first, "month"), F.trunc(last, "month")
        steps = F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    elif period == "week":
        lo, hi = week_end(first), week_end(last)
        steps = F.sequence(lo, hi, F.expr("INTERVAL 7 DAYS"))
    else:
        raise ValueError(f"period must be one of {PERIODS}, got {period!r}")
    return F.when(lo <= hi, steps).otherwise(F.array().cast("array<date>"))


def period_label(step: Column | str, period: str) -> Column:
    """Period-end date of a key from ``period_steps``."""
    if period == "month":
        return F.last_day(_col(step))
    if period == "week":
        return _col(step)
    raise ValueError(f"period must be one of {PERIODS}, got {period!r}")


# Reference SQL (DuckDB) of the calendar labels.
PERIOD_END_LABELS_SQL = """
SELECT DISTINCT event_date, strftime(event_date, '%Y-%m-%d') AS iso_label,
       last_day(event_date) AS month_end,
       CAST(event_date + to_days(CAST((7 - isodow(event_date)) % 7 AS INTEGER)) AS DATE) AS week_end,
       CASE WHEN event_date = last_day(event_date) THEN event_date
            ELSE CAST(date_trunc('month', event_date) - INTERVAL 1 DAY AS DATE) END AS month_cutoff
FROM crime_reports WHERE event_date IS NOT NULL
"""

LOCALIZED_DATE_LABELS_SQL = """
WITH d AS (SELECT DISTINCT event_date FROM crime_reports WHERE event_date IS NOT NULL)
SELECT event_date, 'fr' AS lang,
       strftime(event_date, '%d') || ' ' ||
       ['janvier', 'février', 'mars', 'avril', 'mai', 'juin', 'juillet', 'août', 'septembre',
        'octobre', 'novembre', 'décembre'][month(event_date)] || ' ' ||
       strftime(event_date, '%Y') AS label
FROM d
UNION ALL
SELECT event_date, 'en', strftime(event_date, '%B %d, %Y') FROM d
"""
