"""Determine which month partitions a micro-batch can affect."""

from calendar import monthrange
from collections.abc import Iterable
from datetime import date


def expand_months(
    months: Iterable[date], days_before: int = 0, days_after: int = 0
) -> set[date]:
    """Return all months that overlap the given months once each is extended by `days_before` and `days_after`."""
    expanded_months = set()
    for month in months:
        start_ordinal = month.toordinal() - days_before
        end_ordinal = (
            month.toordinal() + monthrange(month.year, month.month)[1] - 1 + days_after
        )
        ordinals = range(
            max(start_ordinal, 1), min(end_ordinal, date.max.toordinal()) + 1
        )
        expanded_months.update(
            date.fromordinal(ordinal).replace(day=1) for ordinal in ordinals
        )
    return expanded_months
