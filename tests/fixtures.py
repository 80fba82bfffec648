"""Small tables the tests build themselves."""

from __future__ import annotations

import datetime as dt

# Ten scanner profiles with hand-checked statistics (made up for the tests).
GOLDEN_ROWS = [
    (1, "23-2323", 2, 10.0, 4, 160, 1, True, "BR"),
    (2, "23-2323", 2, 20.0, 5, 200, 2, True, "BR"),
    (3, "23-2323-80", 3, 30.0, 9, 400, 2, True, "CN"),
    (4, "23-2323-80", 3, 40.0, 10, 420, 3, True, "BR"),
    (5, "80-2323-23", 3, 50.0, 50, 2100, 4, False, "US"),
    (6, "80-8080", 2, 60.0, 99, 4000, 1, False, "US"),
    (7, "80-8080", 2, 70.0, 100, 4400, 2, False, "DE"),
    (8, "80-8080-23", 3, 80.0, 1000, 44000, 5, True, "CN"),
    (9, "22-445-3389", 3, 90.0, 100001, 4000040, 6, False, "US"),
    (10, "22", 1, 100.0, 100000000, 4000000000, 1, False, "DE"),
]
GOLDEN_SCHEMA = (
    "id bigint, ports_scanned_str string, numports bigint, lifetime double, Packets bigint, "
    "Bytes bigint, MinUniqueDests bigint, mirai boolean, Country string"
)

T0 = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def full_profile(i: int, ports: str | None, day: int = 0, src: str = "10.0.0.1", packets: int | None = 10,
                 mirai: bool | None = False, country: str | None = "BR", deliver_day: int | None = None,
                 numports: int | None = None, lifetime: float | None = 1.0) -> tuple:
    """A scanner_profiles row (all columns), made up for the tests."""
    first = T0 + dt.timedelta(days=day, hours=1)
    deliver = T0 + dt.timedelta(days=day if deliver_day is None else deliver_day, hours=2)
    return (i, src, first, first + dt.timedelta(minutes=5), lifetime, ports, numports, packets,
            None if packets is None else packets * 40, 1, mirai, country, 4200000000, deliver)
