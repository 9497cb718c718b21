"""Calendar rules of the forecast jobs.

A forecast for run date D trains on two earlier days. The weekday rule picks
days of matching kind (working day or weekend) close to D:

=========  ===============  ==============================
D is       training days    meaning
=========  ===============  ==============================
Monday     D-7, D-6         last week's Monday and Tuesday
Tuesday    D-8, D-7         last week's Monday and Tuesday
Wednesday  D-2, D-1         this Monday and Tuesday
Thursday   D-2, D-1         this Tuesday and Wednesday
Friday     D-2, D-1         this Wednesday and Thursday
Saturday   D-7, D-6         last weekend
Sunday     D-8, D-7         last weekend
=========  ===============  ==============================

The last-two-weeks rule takes D-14 and D-7. Either way the two days form one
48-hour series, earlier day first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAY = "weekday"
LAST_TWO_WEEKS = "last_two_weeks"

# Days before the run date of the (earlier, later) training day, by ISO weekday
# of the run date, Monday = 1 to Sunday = 7.
WEEKDAY_OFFSETS = {1: (7, 6), 2: (8, 7), 3: (2, 1), 4: (2, 1), 5: (2, 1), 6: (7, 6), 7: (8, 7)}
LAST_TWO_WEEKS_OFFSETS = (14, 7)


def iso_weekday(date: Column) -> Column:
    """ISO weekday: Monday = 1 to Sunday = 7 (``dayofweek`` has Sunday = 1)."""
    return F.weekday(date) + 1


def training_offsets(run_date: Column, rule: str = WEEKDAY) -> Column:
    """``array(earlier, later)`` of days before ``run_date`` to train on."""
    if rule == LAST_TWO_WEEKS:
        return F.array(*[F.lit(d) for d in LAST_TWO_WEEKS_OFFSETS])
    if rule != WEEKDAY:
        raise ValueError(f"unknown training rule {rule!r}")
    wd = iso_weekday(run_date)
    expr = None
    for day, (first, second) in WEEKDAY_OFFSETS.items():
        pair = F.array(F.lit(first), F.lit(second))
        expr = F.when(wd == day, pair) if expr is None else expr.when(wd == day, pair)
    return expr


def date_text(date: Column) -> Column:
    """A date as ``yyyy-MM-dd`` text."""
    return F.date_format(date, "yyyy-MM-dd")
