"""Cron expression parsing and evaluation, in UTC.

Two formats are supported. In `minute hour day month weekday`, Sunday is 0 or 7, and if both day fields are restricted,
a date may match either. In `cron(minute hour day month weekday year)`, Sunday is 1 and exactly one day field is `?`.

A field is a list of numbers, names, ranges or `*`, each with an optional `/step`. The day field also accepts `L` (last
day of the month), and the weekday field accepts forms such as `FRIL` and `FRI#2` (last and second Friday of the month).
"""

import calendar
import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

_MONTHS = "JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC".split()
_WEEKDAYS = "SUN MON TUE WED THU FRI SAT".split()
_FIRST_YEAR, _LAST_YEAR = 1970, 2199
_EVERY, _LAST = 0, -1


@dataclass(frozen=True)
class Recurrence:
    """A parsed cron schedule. `minutes` holds the fire times in minutes since midnight; None means unrestricted.

    Each entry in `weekdays` is a (weekday, occurrence within the month) pair, with Sunday as 0.
    """

    minutes: tuple[int, ...]
    days: frozenset[int] | None
    months: frozenset[int]
    weekdays: frozenset[tuple[int, int]] | None
    years: frozenset[int] | None

    @classmethod
    def parse(cls, expression: str) -> "Recurrence":
        """Parse a cron expression in either supported format. Raise `ValueError` if it is malformed."""
        try:
            if wrapper_match := re.fullmatch(r"\s*CRON\((.*)\)\s*", expression.upper()):
                minute, hour, day, month, weekday, year = _fields(wrapper_match[1], 6)
                if (day == "?") == (weekday == "?"):
                    raise ValueError("exactly one day field must be ?")
            else:
                minute, hour, day, month, weekday, year = (
                    *_fields(expression.upper(), 5),
                    "*",
                )
            wildcards = ("*", "?") if wrapper_match else ("*",)
            return cls(
                tuple(
                    sorted(
                        60 * h + m
                        for h in _numbers(hour, 0, 23)
                        for m in _numbers(minute, 0, 59)
                    )
                ),
                None if day in wildcards else _parse_days_of_month(day),
                _numbers(month, 1, 12, _MONTHS),
                (
                    None
                    if weekday in wildcards
                    else _parse_days_of_week(weekday, sunday=1 if wrapper_match else 0)
                ),
                None if year == "*" else _numbers(year, _FIRST_YEAR, _LAST_YEAR),
            )
        except ValueError as error:
            raise ValueError(f"malformed recurrence {expression!r}: {error}") from None

    def fires_on(self, day: date) -> bool:
        """Return whether the schedule fires on the given date."""
        if day.month not in self.months or (
            self.years is not None and day.year not in self.years
        ):
            return False
        days_left = calendar.monthrange(day.year, day.month)[1] - day.day
        day_keys = {day.day, _LAST} if days_left == 0 else {day.day}
        occurrences = [_EVERY, (day.day + 6) // 7] + [_LAST] * (days_left < 7)
        weekday_keys = {
            (day.isoweekday() % 7, occurrence) for occurrence in occurrences
        }
        matches = [
            field & keys
            for field, keys in ((self.days, day_keys), (self.weekdays, weekday_keys))
            if field
        ]
        return not matches or any(matches)


def _fields(expression: str, expected_count: int) -> list[str]:
    if len(fields := expression.split()) != expected_count:
        raise ValueError(f"it has {len(fields)} fields instead of {expected_count}")
    return fields


def _numbers(
    field: str, min_value: int, max_value: int, names: Sequence[str] = ()
) -> frozenset[int]:
    def parse_value(token: str) -> int:
        value = (
            names.index(token) + min_value
            if token in names
            else int(token) if token.isdigit() else None
        )
        if value is None or not min_value <= value <= max_value:
            raise ValueError(f"{token} is not from {min_value} to {max_value}")
        return value

    values = set()
    for item in field.split(","):
        if not (
            match := re.fullmatch(
                r"(?:\*|(\w+)(?:-(\w+))?)(?:/0*([1-9]\d*))?", item, re.ASCII
            )
        ):
            raise ValueError(f"{item!r} is no number, range or step")
        first, last, step = match.groups()
        start = parse_value(first) if first else min_value
        stop = parse_value(last) if last else start if first and not step else max_value
        # Sunday may also end a range, as in FRI-SUN.
        stop += 7 if last == "SUN" and stop < start else 0
        if stop < start:
            raise ValueError(f"{item} runs backwards")
        values.update(range(start, stop + 1, int(step or 1)))
    return frozenset(values)


def _parse_days_of_month(field: str) -> frozenset[int]:
    return frozenset(
        day
        for item in field.split(",")
        for day in ([_LAST] if item == "L" else _numbers(item, 1, 31))
    )


def _parse_days_of_week(field: str, sunday: int) -> frozenset[tuple[int, int]]:
    weekdays = set()
    for item in field.split(","):
        days, is_last, occurrence = re.fullmatch(
            r"(.*?)(?:(L)|#([1-5]))?", item
        ).groups()
        occurrence = _LAST if is_last else int(occurrence or _EVERY)
        weekdays.update(
            ((weekday - sunday) % 7, occurrence)
            for weekday in _numbers(days, sunday, 7, _WEEKDAYS)
        )
    return frozenset(weekdays)
