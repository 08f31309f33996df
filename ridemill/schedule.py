"""Month utilities and the monthly file load schedule. A month is represented by its first day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta

from ridemill.schemas import FHV, GREEN, YELLOW, Service

Schedule = Mapping[Service, Sequence[date]]


def parse_month(text: str) -> date:
    """Parse a month in ``YYYY-MM`` format."""
    return datetime.strptime(text, "%Y-%m").date()


def month_range(start: date, stop: date) -> list[date]:
    """List the months from the month of ``start`` (inclusive) to that of ``stop`` (exclusive)."""
    start_index, stop_index = (day.year * 12 + day.month - 1 for day in (start, stop))
    return [
        date(index // 12, index % 12 + 1, 1) for index in range(start_index, stop_index)
    ]


def list_scheduled_files(schedule: Schedule) -> list[tuple[str, date]]:
    """Return a (service name, month) pair for every file in a schedule."""
    return [
        (service.name, month)
        for service, months in schedule.items()
        for month in months
    ]


# The months for which each service is expected to deliver a file.
LOAD_SCHEDULE: Schedule = {
    YELLOW: month_range(date(2019, 1, 1), date(2021, 1, 1)),
    GREEN: month_range(date(2019, 1, 1), date(2021, 1, 1)),
    FHV: month_range(date(2019, 1, 1), date(2020, 1, 1)),
}


def build_schedule(
    services: Sequence[Service], first: date | None = None, last: date | None = None
) -> Schedule:
    """Build the load schedule for ``services``, optionally overriding its inclusive bounds."""

    def resolve_months(service: Service) -> list[date]:
        default_months = LOAD_SCHEDULE.get(service)
        if not default_months and not (first and last):
            raise ValueError(
                f"{service.name} has no schedule; give its first and last month"
            )
        stop = (last or default_months[-1]).replace(day=1) + timedelta(days=31)
        return month_range(first or default_months[0], stop)

    return {service: resolve_months(service) for service in services}
