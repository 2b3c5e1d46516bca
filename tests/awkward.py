"""Small source tables with nulls, duplicates, ties, extreme values, orphaned ids and hot keys.

All names and malformed strings are synthetic test data.
"""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

from lapledger.sources.schemas import SCHEMAS
from tests.support import LOOKUPS

_FIRST_NAMES = [
    "Ana",
    "ana",
    "Ana ",
    "Åna",
    "Åna",
    "Bo",
    "Boe",
    "Cy",
    "",
    "None",
    "nan",
]
_LAST_NAMES = ["Velo", "Vélo", "Vello", "Ruß", "ﬁn", "Fin", "Z🏁", "", "nan", None]
_TEAMS = ["Comet", "comet", "Zephyr", "Öst", "🏎" * 51, "", "None", "nan", None]
_EVENTS = [
    "Harbour Prize",
    "Night Prize",
    "Désert Cup",
    "Désert Cup",
    "Mystery Run",
    "nan",
]
_STATUSES = [
    "Finished",
    "+1 Lap",
    "+\n2 Laps",
    "Lapped",
    'Gear, "3"\n',
    "DSQ",
    "DNS",
    "nan",
    "",
    None,
]
_NUMBERS = [
    "7",
    " 7 ",
    "007",
    "+8",
    "-32768",
    "32768",
    "9" * 30,
    "4.0",
    "7\n",
    "\t7",
    "٧",
    "",
    None,
]
_DOUBLES = [
    0.0,
    1.0,
    2.5,
    3.5,
    -32768.5,
    32767.5,
    1e300,
    math.inf,
    -math.inf,
    math.nan,
    None,
]
_POINTS = [
    0.0,
    25.0,
    12.5,
    0.125,
    -0.125,
    999.994,
    999.996,
    -1000.0,
    math.inf,
    math.nan,
    None,
]
_NANOS = [80_000_000_001, 79_500_000_000, 0, -5, 2**63 - 1, -(2**63), None]
_PRICES = ["0", "-2", "0.01", "4", "4", "9.95", "10", "12", "30"]
_SESSION_CODES = ["FP1", "FP2", "FP3", "Q", "Q", "SS", "S", "R", "R", "R", "r", "TEST"]
_SEASONS = [2023, 2024, 2025, 2026]
_ROUNDS = [*range(1, 15), 25, -3, 10**12]
_HOT_ID = 1


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    rows = _generate_store_tables(rng)
    rows |= {
        "event_schedule": _generate_schedule(rng),
        "raw_session_results": _generate_feed(rng),
    }
    rows |= _generate_market_tables(rng, rows)
    tables = {
        table: [dict(zip(SCHEMAS[table], row)) for row in rows[table]] for table in rows
    }
    return tables | {"feed_lookups": LOOKUPS}


def _maybe_null(rng: Random, value):
    return None if rng.random() < 0.1 else value


def _random_timestamp(rng: Random, season: int) -> datetime:
    """Sample from a small set of timestamps to produce ties. One falls in an Auckland DST gap."""
    month, day, hour = rng.choice(
        [(1, 1, 0), (7, 1, 0), (7, 8, 0), (9, 28, 2), (9, 21, 2)]
    )
    return datetime(season, month, day, hour) - timedelta(
        microseconds=rng.choice([0, 0, 1])
    )


def _generate_store_tables(rng: Random) -> dict[str, list[tuple]]:
    choice = rng.choice
    weekends = [
        (
            weekend_id,
            f"{season} {choice(_EVENTS)}",
            season,
            round_number,
            _maybe_null(rng, _random_timestamp(rng, season).date()),
            choice([1, 1, 1, 2, 3, 4, 77, None]),
            choice([True, False, None]),
        )
        for weekend_id, (season, round_number) in enumerate(
            (season, round_number)
            for season in _SEASONS
            for round_number in _ROUNDS[: 3 if season == 2026 else None]
        )
    ]
    weekends.append((90, "2019 Early Bird", 2019, 1, date(1969, 12, 31), 1, None))
    sessions = [
        (
            10 * weekend_id + session_type,
            weekend_id,
            session_type,
            _maybe_null(rng, _random_timestamp(rng, season)),
        )
        for weekend_id, _, season, *_ in [*weekends, (500, None, 2027)]
        for session_type in (1, 2, 3, 4)
        if rng.random() < (0.95 if session_type == 3 else 0.3)
    ]
    positions = [*range(7), *range(1, 5), 32767, -32768, None]
    results = [
        (
            session_id,
            driver_id,
            (
                choice([_HOT_ID] * 3 + [2, 3, 4, 5, 900])
                if driver_id < 30
                else 1000 + driver_id // 2
            ),
            choice(positions),
            choice(positions),
            choice(["finished"] * 6 + ["dnf", "dnf", "dsq", "dns", "DNF", None]),
            _maybe_null(rng, rng.randrange(70)),
            Decimal(choice(["0", "0", "0", "1", "0.01", "12.5", "25", "-3", "999.99"])),
            choice(positions),
            choice([True, False, None]),
        )
        for session_id in [*(row[0] for row in sessions if row[2] > 1), 70_000]
        for driver_id in sorted(_sample_driver_ids(rng))
    ]
    prices = [
        (
            driver_id,
            _maybe_null(rng, Decimal(choice(_PRICES))),
            (
                _random_timestamp(rng, choice([1969, 2022, *_SEASONS]))
                if rng.random() < 0.97
                else None
            ),
        )
        for driver_id in [*range(1, 33), 40_000] * 6 + [_HOT_ID] * 100
    ]
    return {
        "countries": [(1, "Moruk", "QI"), (2, "Moruk", "XM"), (5, "XD", "XD")],
        "circuits": [
            (
                1,
                "Dune Ring",
                "Sandby",
                5,
                Decimal("4.125"),
                12,
                "clockwise",
                "permanent",
            ),
            (2, "Old Town", None, 1, None, None, None, "street"),
            (3, "Lost Valley", None, None, None, None, None, None),
            (4, "Far Field", None, 60, None, None, None, "street"),
        ],
        "constructors": [
            (
                constructor_id,
                name,
                name[:50],
                choice([1, 2, 5, 60, None]),
                choice([1, 70, None]),
            )
            for constructor_id, name in enumerate(
                ["Comet", "Zephyr", "Öst", "", "Idle"], 1
            )
        ],
        "constructor_seasons": [
            (
                choice([1, 2, 3, 800]),
                _maybe_null(rng, choice(_SEASONS)),
                choice(["V8", "v8", "É", None]),
            )
            for _ in range(30)
        ],
        "drivers": [
            (
                driver_id,
                choice(_FIRST_NAMES),
                choice(_LAST_NAMES),
                choice([1, 2, 5, 60, None]),
            )
            for driver_id in range(3, 35)
        ]
        + [
            (_HOT_ID, "Ana", "Velo", 1, 7, date(2000, 2, 29), None),
            (2, "Ana", "Velo", 1),
        ],
        "race_weekends": weekends,
        "race_sessions": sessions,
        "session_results": results,
        "driver_price_changes": prices + prices[::7],
    }


def _generate_market_tables(
    rng: Random, tables: dict[str, list[tuple]]
) -> dict[str, list[tuple]]:
    odds = ["0", "0.001", "0.05", "0.4", "0.999", "1"]
    quotes = [
        (
            *result[:2],
            _maybe_null(rng, _random_timestamp(rng, rng.choice(_SEASONS))),
            _maybe_null(rng, Decimal(rng.choice(odds))),
        )
        for result in tables["session_results"] * 3
    ]
    team_prices = [row for row in tables["driver_price_changes"] if row[0] < 8]
    return {
        "win_quotes": quotes + quotes[::9],
        "constructor_price_changes": team_prices,
    }


def _sample_driver_ids(rng: Random) -> set[int]:
    """Sample a session's driver ids. A few only race each other; the hot key is in most races."""
    if rng.random() < 0.08:
        return set(rng.sample(range(30, 35), rng.choice([1, 2, 3])))
    frequent_ids = {_HOT_ID, *rng.sample(range(2, 7), 4)}
    return frequent_ids | set(
        rng.sample([*range(7, 30), 30_000], rng.choice([0, 3, 6, 12]))
    )


def _generate_schedule(rng: Random) -> list[tuple]:
    def generate_sessions(season: int) -> list | None:
        entries = [
            _maybe_null(
                rng,
                (
                    _maybe_null(rng, code),
                    _maybe_null(rng, _random_timestamp(rng, season)),
                ),
            )
            for code in rng.choices(_SESSION_CODES, k=rng.choice([0, 3, 6]))
        ]
        return _maybe_null(rng, entries)

    rounds = [
        (
            season,
            round_number,
            rng.choice(_EVENTS),
            rng.random() < 0.2,
            generate_sessions(season),
        )
        for season in _SEASONS
        for round_number in rng.choices(_ROUNDS, k=25)
    ]
    return rounds + rounds[::5]


def _generate_feed(rng: Random) -> list[tuple]:
    choice = rng.choice
    driver_names = [("Ana", "Velo")] * 12 + [
        (_maybe_null(rng, choice(_FIRST_NAMES)), choice(_LAST_NAMES)) for _ in range(24)
    ]
    rows = []
    for row_index in range(900):
        season = choice([2024, 2025, 2026, 2026, 2026])
        round_number = choice([1, 1, 1, 2, 3, *_ROUNDS])
        driver_index = rng.randrange(len(driver_names))
        late_mapping = row_index > 600 or (round_number + driver_index) % 3 == 0
        rows.append(
            (
                3 * row_index - 5,
                season,
                round_number,
                choice(_SESSION_CODES),
                choice(_EVENTS if round_number % 5 and late_mapping else _EVENTS[3:]),
                _maybe_null(rng, _random_timestamp(rng, season)),
                choice(
                    [f"ref{driver_index}"] * 30
                    + [f"ref{driver_index + 1}", "", "nan", "None", None]
                ),
                choice(_NUMBERS),
                *driver_names[driver_index],
                choice(["Ana Velo", " padded ", None]),
                choice(["VEL", "nan", None]),
                choice(
                    ["GAL", "MOR", "gal", "nan"]
                    if late_mapping and driver_index % 7
                    else ["", None]
                ),
                choice(["comet", "zephyr", "", None]),
                choice(["Comet"] * 4 + _TEAMS),
                choice(_DOUBLES),
                choice(_DOUBLES),
                choice(["1", "R", "", None]),
                *rng.choices(_NANOS, k=4),
                choice(_STATUSES),
                choice(_POINTS),
                choice(_DOUBLES),
            )
        )
    refetched_rows = [
        (10_000 + n, *row[1:]) for n, row in enumerate(rows[::9] + rows[:1] * 300)
    ]
    feed_rows = rows + refetched_rows + rows[::11]
    rng.shuffle(feed_rows)
    return feed_rows
