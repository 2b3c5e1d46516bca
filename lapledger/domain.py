"""Domain types and constants for race weekends."""

from typing import NamedTuple


class SessionType(NamedTuple):
    """A session type that is loaded into the normalized store."""

    id: int
    name: str
    feed_code: str
    scores_points: bool


QUALIFYING = SessionType(1, "qualifying", "Q", False)
SPRINT = SessionType(2, "sprint", "S", True)
RACE = SessionType(3, "race", "R", True)
SESSION_TYPES = (QUALIFYING, SPRINT, RACE)

# The feed's session codes, in extraction order.
FEED_CODES = ["FP1", "FP2", "FP3", "Q", "SS", "S", "R"]
PRACTICE_CODES = ["FP1", "FP2", "FP3"]
SHOOTOUT_CODE = "SS"
SCORING_CODES = [SPRINT.feed_code, RACE.feed_code]

OUTCOMES = ["finished", "dnf", "dsq", "dns"]

# Natural keys, using the feed's column names.
WEEKEND_KEY = ["season_year", "round_number"]
SESSION_KEY = [*WEEKEND_KEY, "session_type_code"]
DRIVER_NAME = ["first_name", "last_name"]

# Number of races that make up a driver's recent form.
FORM_RACES = 5
