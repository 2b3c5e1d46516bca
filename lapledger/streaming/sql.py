"""DuckDB reference queries that tests compare with the final output of the streaming jobs."""

from lapledger.plans.sql import STAGED_RESULTS, rounded_ratio_sql
from lapledger.quality.sql import FIRST_VERSIONS, NAMED_DELIVERIES, PARTITION_BY_RESULT

DISTINCT_STAGED_RESULTS = f"SELECT DISTINCT * FROM ({STAGED_RESULTS})"

LIVE_DRIVER_FORM = f"""
WITH newest AS (
    SELECT *, coalesce(points_scored, 0) AS points FROM ({NAMED_DELIVERIES})
    WHERE session_type_code = 'R'
    QUALIFY row_number() OVER ({PARTITION_BY_RESULT} ORDER BY ingest_seq DESC) = 1
), seasons AS (
    SELECT season_year, first_name, last_name, count(*) AS races,
           sum(points)::decimal(15,2) AS total_points, max(round_number) AS last_round,
           list(points ORDER BY round_number DESC)[:5] AS recent
    FROM newest GROUP BY ALL
)
SELECT * EXCLUDE (recent),
       {rounded_ratio_sql("list_sum(recent)", "len(recent)", 5, 2)} AS rolling_5_race_avg
FROM seasons
"""

CORRECTION_ALERTS = f"""
SELECT ingest_seq, season_year, round_number, session_type_code, first_name, last_name,
       lag(finish_position) OVER versions AS old_finish, finish_position AS new_finish,
       lag(outcome_status) OVER versions AS old_status, outcome_status AS new_status,
       lag(points_scored) OVER versions AS old_points, points_scored AS new_points
FROM ({NAMED_DELIVERIES}) WHERE session_type_code IN ('S', 'R')
WINDOW versions AS ({PARTITION_BY_RESULT} ORDER BY ingest_seq)
QUALIFY row_number() OVER versions > 1 AND (
    old_finish IS DISTINCT FROM new_finish OR old_status IS DISTINCT FROM new_status
    OR old_points IS DISTINCT FROM new_points
)
"""

QUALIFYING_RACE_PAIRS = f"""
WITH kept AS ({FIRST_VERSIONS})
SELECT season_year, round_number, first_name, last_name, q.finish_position AS qualifying_position,
       r.grid_position, r.finish_position,
       nullif(r.grid_position, 0)::int - q.finish_position AS grid_drop,
       q.finish_position::int - r.finish_position AS places_gained
FROM kept q JOIN kept r USING (season_year, round_number, first_name, last_name)
WHERE q.session_type_code = 'Q' AND r.session_type_code = 'R'
"""

PRICE_BARS = """
SELECT driver_id,
       time_bucket(INTERVAL 28 DAYS, effective_from, TIMESTAMP '1970-01-01') AS window_start,
       first(price ORDER BY effective_from, price DESC) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       first(price ORDER BY effective_from DESC, price DESC) AS close_price, count(*) AS changes
FROM driver_price_changes WHERE price IS NOT NULL AND effective_from IS NOT NULL
GROUP BY ALL
"""
