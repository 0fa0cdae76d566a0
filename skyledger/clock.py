"""Helpers for resolving a job's run date."""

import datetime
import re


def today() -> datetime.date:
    """Return the current date in UTC."""
    return datetime.datetime.now(datetime.UTC).date()


def run_day(day: datetime.date | str | None) -> datetime.date:
    """Resolve the run date from a date or a yyyyMMdd or yyyy-MM-dd string. None means today."""
    if day is None:
        return today()
    if isinstance(day, datetime.date):
        return day
    if not re.fullmatch(r"[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        raise ValueError(f"{day!r} is not a yyyyMMdd date")
    return datetime.date.fromisoformat(day)
