"""Independent DuckDB reference queries used by the tests to verify the analytics results."""

from lapledger.plans.sql import (
    CONSTRUCTOR_PERFORMANCE,
    DATED_RESULTS,
    DIM_CIRCUIT,
    DIM_DATE,
    DIM_DRIVER,
    FACT_SESSION_RESULT,
    LINE_OF_Y_ON_X,
    RACE_RESULTS,
    box_plots_sql,
    rounded_ratio_sql,
    seconds_sql,
)
from lapledger.quality.sql import FIRST_VERSIONS, PARTITION_BY_RESULT

DRIVER_STANDINGS = f"""
WITH totals AS (
    SELECT season_year, driver_id,
           sum(if(session_type_id = 3, points_scored, 0))::decimal(15,2) AS race_points,
           sum(if(session_type_id = 2, points_scored, 0))::decimal(15,2) AS sprint_points,
           sum(points_scored)::decimal(15,2) AS total_points,
           count(*) FILTER (session_type_id = 3 AND finish_position = 1) AS wins,
           count(*) FILTER (session_type_id = 3 AND finish_position = 2) AS seconds,
           count(*) FILTER (session_type_id = 3 AND finish_position = 3) AS thirds
    FROM ({DATED_RESULTS}) WHERE session_type_id IN (2, 3) GROUP BY ALL
)
SELECT *,
       rank() OVER (season ORDER BY (total_points, wins, seconds, thirds) DESC) AS standing,
       rank() OVER (season ORDER BY (race_points, wins, seconds, thirds) DESC)
           AS race_only_standing,
       (max(total_points) OVER season - total_points)::decimal(15,2) AS points_behind
FROM totals WINDOW season AS (PARTITION BY season_year)
"""

CONSTRUCTOR_STANDINGS = f"""
WITH monthly AS (
    SELECT season_year, date_trunc('month', start_date)::date AS raced_in, constructor_id,
           sum(points_scored) AS points
    FROM ({DATED_RESULTS}) WHERE session_type_id IN (2, 3) AND start_date IS NOT NULL GROUP BY ALL
), ranked AS (
    SELECT season_year, month_start, constructor_id,
           sum(if(raced_in = month_start, points, 0))::decimal(15,2) AS month_points,
           sum(points)::decimal(15,2) AS season_points,
           rank() OVER (PARTITION BY season_year, month_start ORDER BY sum(points) DESC) AS standing
    FROM monthly
    JOIN (SELECT DISTINCT season_year, raced_in AS month_start FROM monthly) USING (season_year)
    WHERE raced_in <= month_start
    GROUP BY season_year, month_start, constructor_id
)
SELECT *, lag(standing) OVER (PARTITION BY season_year, constructor_id ORDER BY month_start)
          - standing AS places_gained
FROM ranked
"""

DRIVER_SEAT_STINTS = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY season_year, round_number) AS n,
           row_number() OVER (
               PARTITION BY driver_id, constructor_id ORDER BY season_year, round_number
           ) AS n_in_team
    FROM ({RACE_RESULTS})
)
SELECT driver_id, row_number() OVER (PARTITION BY driver_id ORDER BY min(n)) AS stint_number,
       constructor_id, arg_min(season_year, n) AS first_season,
       arg_min(round_number, n) AS first_round, arg_max(season_year, n) AS last_season,
       arg_max(round_number, n) AS last_round, count(*) AS races,
       sum(points_scored)::decimal(15,2) AS total_points
FROM numbered GROUP BY driver_id, constructor_id, n - n_in_team
"""

SCORING_STREAKS = f"""
WITH numbered AS (
    SELECT *, points_scored > 0 AS scored,
           row_number() OVER (PARTITION BY driver_id ORDER BY season_year, round_number) AS n,
           row_number() OVER (
               PARTITION BY driver_id, points_scored > 0 ORDER BY season_year, round_number
           ) AS n_alike
    FROM ({RACE_RESULTS})
), runs AS (
    SELECT driver_id, scored, count(*) AS length, min(n) AS began,
           arg_min(season_year, n) AS season_year, arg_min(round_number, n) AS round_number
    FROM numbered GROUP BY driver_id, scored, n - n_alike
)
SELECT driver_id, sum(length)::bigint AS races, max(if(scored, length, 0)) AS longest_streak,
       first(season_year ORDER BY length DESC, began) FILTER (scored) AS streak_season,
       first(round_number ORDER BY length DESC, began) FILTER (scored) AS streak_round,
       max(if(scored, 0, length)) AS longest_drought,
       arg_max(if(scored, length, 0), began) AS current_streak
FROM runs GROUP BY driver_id
"""

_CO_MOMENT = "count(*) * sum(x * {0}) - sum(x) * sum({0})"

FORM_MOVERS = f"""
WITH numbered AS (
    SELECT *, points_scored AS y, row_number() OVER (season ORDER BY round_number) AS x,
           count(*) OVER season AS n
    FROM ({RACE_RESULTS}) WINDOW season AS (PARTITION BY driver_id, season_year)
)
SELECT driver_id, season_year, count(*) AS races,
       (0.2 * sum(y) FILTER (x > n - 5))::decimal(7,3) AS recent_avg,
       (0.2 * sum(y) FILTER (x > n - 10 AND x <= n - 5))::decimal(7,3) AS earlier_avg,
       ['down', 'flat', 'up'][sign(recent_avg - earlier_avg) + 2] AS trend,
       {rounded_ratio_sql(_CO_MOMENT.format("y"), _CO_MOMENT.format("x"), 9, 4)} AS points_slope
FROM numbered WHERE n >= 10 GROUP BY driver_id, season_year
"""

TEAMMATE_HEAD_TO_HEAD = f"""
WITH cars AS (
    SELECT *, if(start_position = 0, 99999, start_position) AS slot FROM ({RACE_RESULTS})
)
SELECT a.season_year, constructor_id, a.driver_id AS driver_id_a, b.driver_id AS driver_id_b,
       count(*) AS races,
       count(*) FILTER (a.finish_position < b.finish_position) AS a_finished_ahead,
       count(*) FILTER (b.finish_position < a.finish_position) AS b_finished_ahead,
       count(*) FILTER (a.slot < b.slot) AS a_started_ahead,
       count(*) FILTER (b.slot < a.slot) AS b_started_ahead,
       sum(a.points_scored)::decimal(15,2) AS points_a,
       sum(b.points_scored)::decimal(15,2) AS points_b
FROM cars a JOIN cars b USING (session_id, constructor_id)
WHERE a.driver_id < b.driver_id GROUP BY ALL
"""

TEAMMATE_NETWORKS = """
WITH RECURSIVE met AS (
    SELECT DISTINCT a.driver_id, b.driver_id AS other_id
    FROM session_results a JOIN session_results b USING (session_id, constructor_id)
), reach AS (
    FROM met
    UNION
    SELECT reach.driver_id, met.other_id FROM reach JOIN met ON met.driver_id = reach.other_id
)
SELECT driver_id, teammates, min(other_id) AS network_id, count(*) AS network_size
FROM reach
JOIN (SELECT driver_id, count(*) - 1 AS teammates FROM met GROUP BY ALL) USING (driver_id)
GROUP BY ALL
"""

_EFFECTIVE_PRICES = """
SELECT driver_id, effective_from, max(price) AS price FROM driver_price_changes
WHERE price IS NOT NULL AND effective_from IS NOT NULL GROUP BY ALL
"""

DRIVER_PRICE_HISTORY = f"""
WITH steps AS (
    SELECT *, price - lag(price) OVER (PARTITION BY driver_id ORDER BY effective_from) AS step
    FROM ({_EFFECTIVE_PRICES})
)
SELECT driver_id, row_number() OVER log AS version, price, effective_from AS valid_from,
       lead(effective_from) OVER log AS valid_to, valid_to IS NULL AS is_current,
       step::decimal(6,2) AS price_step
FROM steps WHERE step IS DISTINCT FROM 0
WINDOW log AS (PARTITION BY driver_id ORDER BY effective_from)
"""

PRICED_RACE_RESULTS = f"""
SELECT r.*, price, effective_from AS price_since
FROM ({RACE_RESULTS}) r
LEFT JOIN ({_EFFECTIVE_PRICES}) p ON p.driver_id = r.driver_id AND effective_from <= start_datetime
QUALIFY row_number() OVER (PARTITION BY session_id, r.driver_id ORDER BY effective_from DESC) = 1
"""

VALUE_AT_RACE_TIME = f"""
SELECT session_id, driver_id, season_year, points_scored, price, price_since,
       {rounded_ratio_sql("points_scored", "price", 12, 4)} AS points_per_million
FROM ({PRICED_RACE_RESULTS})
"""

PRICE_REACTIONS = f"""
WITH moves AS (
    SELECT season_year, finish_position, r.price, arg_max(p.price, effective_from) AS later
    FROM ({PRICED_RACE_RESULTS}) r JOIN ({_EFFECTIVE_PRICES}) p USING (driver_id)
    WHERE effective_from <= start_datetime + INTERVAL 168 HOURS
    GROUP BY session_id, driver_id, season_year, finish_position, r.price
)
SELECT season_year, finish_position, count(*) AS results, count(*) FILTER (later > price) AS rises,
       count(*) FILTER (later < price) AS falls, sum(later - price)::decimal(15,2) AS total_move,
       avg(later - price) AS avg_move
FROM moves WHERE price > 0 AND later > 0 GROUP BY ALL
"""

GRID_TO_FINISH_MATRIX = f"""
SELECT circuit_type, start_position, finish_position, count(*) AS results,
       count(*) / sum(count(*)) OVER slot AS share,
       sum(count(*)) OVER (slot ORDER BY finish_position NULLS LAST) / sum(count(*)) OVER slot
           AS share_at_or_better
FROM ({RACE_RESULTS}) JOIN circuits USING (circuit_id)
WHERE start_position IS NOT NULL
GROUP BY circuit_type, start_position, finish_position
WINDOW slot AS (PARTITION BY circuit_type, start_position)
"""

CIRCUIT_RACE_PROFILE = f"""
SELECT circuit_id, circuit_name, count(DISTINCT session_id) AS races, count(*) AS results,
       avg(if(outcome_status = 'dnf', 1, 0)) AS dnf_rate,
       avg(if(finish_position = 1, 1, 0)) FILTER (start_position = 1) AS pole_win_rate,
       nullif(
           corr(start_position, finish_position)
               FILTER (outcome_status = 'finished' AND start_position > 0),
           'nan'
       ) AS grid_finish_corr,
       avg(points_scored) FILTER (nationality_country_id = country_id) AS home_avg_points,
       avg(points_scored) FILTER (nationality_country_id <> country_id) AS away_avg_points
FROM ({RACE_RESULTS}) JOIN circuits USING (circuit_id) LEFT JOIN drivers USING (driver_id)
GROUP BY ALL
"""

ENGINE_RELIABILITY = f"""
WITH engines AS (
    SELECT constructor_id, season_year, max(engine_name) AS engine_name
    FROM constructor_seasons GROUP BY ALL
)
SELECT season_year, engine_name, count(DISTINCT constructor_id) AS constructors,
       count(*) AS entries, count(*) FILTER (outcome_status = 'dnf') AS dnfs,
       coalesce(sum(total_laps_completed), 0)::bigint AS laps, dnfs / entries AS dnf_rate,
       laps / nullif(dnfs, 0) AS laps_per_dnf
FROM ({RACE_RESULTS}) LEFT JOIN engines USING (constructor_id, season_year)
GROUP BY season_year, engine_name
"""

QUALIFYING_GAPS = f"""
WITH laps AS (
    SELECT season_year, round_number, first_name, last_name,
           CASE WHEN q3 > 0 THEN 3 WHEN q2 > 0 THEN 2 WHEN q1 > 0 THEN 1 ELSE 0 END AS last_segment,
           list_min([lap FOR lap IN [q1, q2, q3] IF lap > 0]) AS best
    FROM raw_session_results
    WHERE session_type_code = 'Q' AND first_name <> 'nan' AND last_name IS NOT NULL
    QUALIFY row_number() OVER ({PARTITION_BY_RESULT} ORDER BY ingest_seq) = 1
)
SELECT * EXCLUDE (best, pole), {seconds_sql("best")} AS best_seconds,
       {seconds_sql("best - pole")} AS gap_seconds, (best - pole) / pole * 100 AS gap_percent
FROM (SELECT *, min(best) OVER (PARTITION BY season_year, round_number) AS pole FROM laps)
"""

WEEKEND_SCORECARD = f"""
SELECT season_year, round_number, first_name, last_name,
       count(*) FILTER (session_type_code IN ('FP1', 'FP2', 'FP3')) AS practice_sessions,
       max(finish_position) FILTER (session_type_code = 'Q') AS qualifying_position,
       max(finish_position) FILTER (session_type_code = 'SS') AS shootout_position,
       max(finish_position) FILTER (session_type_code = 'S') AS sprint_position,
       max(finish_position) FILTER (session_type_code = 'R') AS race_position,
       max(outcome_status) FILTER (session_type_code = 'R') AS race_outcome,
       coalesce(sum(points_scored) FILTER (session_type_code IN ('S', 'R')), 0)::decimal(7,2)
           AS weekend_points
FROM ({FIRST_VERSIONS}) GROUP BY ALL
"""

RACE_CALENDAR_FLAGS = f"""
WITH dated AS (
    SELECT race_weekend_id, start_date, start_datetime::date AS held_on, session_type_id
    FROM race_weekends LEFT JOIN race_sessions USING (race_weekend_id)
), spans AS (
    SELECT min(least(start_date, held_on)) AS opens, max(greatest(start_date, held_on)) AS closes
    FROM dated GROUP BY race_weekend_id
)
SELECT *, active_weekends > 0 AS is_race_weekend FROM (
    SELECT date_key,
           (SELECT count(*) FROM spans WHERE full_date BETWEEN opens AND closes) AS active_weekends,
           (SELECT count(*) FROM dated WHERE session_type_id = 3 AND held_on = full_date) AS races
    FROM ({DIM_DATE})
)
"""

RACE_CALENDAR = f"""
SELECT d.* REPLACE (f.is_race_weekend AS is_race_weekend)
FROM ({DIM_DATE}) d JOIN ({RACE_CALENDAR_FLAGS}) f ON f.date_key = d.date_key
"""

POINTS_ROLLUP = f"""
SELECT (3 - bit_count(grouping(year, country, nationality)))::int AS depth, year,
       country AS host_country, nationality, count(*) AS results,
       count(DISTINCT driver_key) AS drivers, sum(points_scored)::decimal(18,2) AS total_points,
       count(*) FILTER (did_not_finish_flag) AS dnfs
FROM ({FACT_SESSION_RESULT})
JOIN ({DIM_DATE}) USING (date_key)
JOIN ({DIM_CIRCUIT}) ON circuit_id_natural = circuit_key
JOIN ({DIM_DRIVER}) ON driver_id_natural = driver_key
GROUP BY ROLLUP (year, country, nationality) HAVING results > 0
"""

EXACT_DISTINCT_DRIVERS = """
SELECT (2 - bit_count(grouping(season_year, event_name)))::int AS depth, season_year, event_name,
       count(*) AS raw_rows, count(DISTINCT (first_name, last_name)) AS drivers
FROM raw_session_results WHERE first_name <> 'nan' AND last_name IS NOT NULL
GROUP BY ROLLUP (season_year, event_name) HAVING raw_rows > 0
"""

SORTED_CONSTRUCTOR_POINTS = f"""
SELECT constructor_id, list(points ORDER BY points) AS points
FROM (SELECT constructor_id, sum(points_scored) AS points FROM ({RACE_RESULTS})
      GROUP BY constructor_id, session_id)
GROUP BY constructor_id
"""

DRIVER_CONSISTENCY = box_plots_sql(
    RACE_RESULTS, "driver_id, season_year", "points_scored"
)

CONSTRUCTOR_RECENT_FORM = f"""
SELECT constructor_id, season_year, round_number, constructor_race_points,
       (sum(points) OVER season)::decimal(15,2) AS cumulative_season_points,
       {rounded_ratio_sql("sum(points) OVER recent", "count(*) OVER recent", 15, 2)}
           AS rolling_5_race_avg
FROM (SELECT *, constructor_race_points AS points FROM ({CONSTRUCTOR_PERFORMANCE}))
WINDOW season AS (PARTITION BY constructor_id, season_year ORDER BY round_number),
       recent AS (PARTITION BY constructor_id, season_year ORDER BY round_number ROWS 4 PRECEDING)
"""

CONSTRUCTOR_ALL_TIME_TABLE = f"""
SELECT constructor_name, count(*) AS races, count(*) FILTER (best_finish = 1) AS wins,
       sum(constructor_race_points)::decimal(18,2) AS total_points,
       row_number() OVER (ORDER BY sum(constructor_race_points) DESC, constructor_name) AS sort_rank
FROM ({CONSTRUCTOR_PERFORMANCE}) GROUP BY constructor_name
"""

GRID_FINISH_TREND = f"""
SELECT circuit_id, season_year, {LINE_OF_Y_ON_X}
FROM (SELECT *, start_position AS x, finish_position AS y FROM ({RACE_RESULTS}))
WHERE outcome_status = 'finished' AND x > 0 AND y IS NOT NULL AND circuit_id IS NOT NULL
GROUP BY ALL
"""
