"""DuckDB reference queries that tests use to check which rows each trained model scores."""

from lapledger.plans.sql import DRIVER_VALUE, RACE_RESULTS

TRAINING_POINTS = f"SELECT points_scored FROM ({RACE_RESULTS}) WHERE season_year < 2025"

FORECAST_RESULTS = f"""
SELECT session_id, driver_id, points_scored AS actual_points
FROM ({RACE_RESULTS}) WHERE season_year >= 2025
"""

FORECAST_OUTCOMES = f"""
SELECT session_id, driver_id, outcome_status = 'dnf' AS is_dnf
FROM ({RACE_RESULTS}) WHERE season_year >= 2025 AND outcome_status IS NOT NULL
"""

DRIVERS_TO_PRICE = f"""
SELECT driver_id, max(season_year) AS last_season, current_price FROM ({DRIVER_VALUE}) GROUP BY ALL
"""

SEASON_PROFILES = f"""
SELECT driver_id, season_year, avg_points_per_race, avg_position_change,
       dnfs / races_run AS dnf_rate
FROM ({DRIVER_VALUE}) WHERE races_run >= 5 AND avg_position_change IS NOT NULL
"""

FINISH_GAINS = f"""
SELECT driver_id, season_year, circuit_id,
       avg(finish_position) OVER (PARTITION BY driver_id, season_year) - finish_position AS gain
FROM ({RACE_RESULTS}) SEMI JOIN circuits USING (circuit_id)
WHERE outcome_status = 'finished' AND finish_position IS NOT NULL
"""

TRAINING_VISITS = f"""
SELECT driver_id, c.circuit_id, count(*) FILTER (f.circuit_id = c.circuit_id) AS training_races
FROM ({FINISH_GAINS}) f, circuits c WHERE season_year < 2025 GROUP BY ALL
"""
