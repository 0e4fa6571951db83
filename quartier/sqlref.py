"""Building blocks of the reference SQL (DuckDB dialect) kept beside the operators.

Each operator module states what its queries return as plain SQL over the
input tables registered as views (``crime_reports``, ``hex_zones``,
``display_labels``). The tests run that SQL in DuckDB and compare it with
the Spark result.
"""

# A point is usable when both coordinates are present, not NaN, and inside
# the default map area (lat > 45, lon < -70).
USABLE_POINT = ("lon IS NOT NULL AND lat IS NOT NULL AND NOT isnan(lon) AND NOT isnan(lat) "
                "AND lat > 45 AND lon < -70")

# The last complete month end of a date d.
def month_cutoff(d: str) -> str:
    return (f"(CASE WHEN {d} = last_day({d}) THEN {d} "
            f"ELSE CAST(date_trunc('month', {d}) - INTERVAL 1 DAY AS DATE) END)")


# The Sunday on or after a date d.
def week_end(d: str) -> str:
    return f"CAST({d} + to_days(CAST((7 - isodow({d})) % 7 AS INTEGER)) AS DATE)"


# num / den rounded half to even to one decimal, with exact integer
# arithmetic (num and den are non-negative integers).
def tenths(num: str, den: str) -> str:
    q = f"((10 * ({num})) // ({den}))"
    r = f"((10 * ({num})) % ({den}))"
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE ({q} + CASE WHEN 2 * {r} > ({den}) THEN 1 "
            f"WHEN 2 * {r} = ({den}) THEN {q} % 2 ELSE 0 END) / 10.0 END)")


# The months-th first-of-month strictly before a date g.
def recent_start(g: str, months: int | str) -> str:
    return (f"CAST(date_trunc('month', {g} - INTERVAL 1 DAY) "
            f"+ to_months(CAST(1 - ({months}) AS INTEGER)) AS DATE)")
