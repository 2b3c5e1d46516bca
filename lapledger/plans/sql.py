"""Independent DuckDB SQL reference queries for the warehouse jobs, run over the source tables.

Tests compare each job with its query. Generated IDs are excluded because any unused ID is valid.
"""

from lapledger.plans.reports import CHART_ROUND_ORDER


def rounded_ratio_sql(
    numerator: str, denominator: str, precision: int, scale: int
) -> str:
    """Build SQL for a ratio rounded half away from zero.

    Uses integer arithmetic because DuckDB performs division in double precision.
    """
    dividend = f"(({numerator}) * {100 * 10**scale}::hugeint)::hugeint"
    divisor = f"nullif((({denominator}) * 100)::hugeint, 0)"
    magnitude = f"(2 * abs({dividend}) + abs({divisor})) // (2 * abs({divisor}))"
    unscaled_value = f"sign({dividend}) * sign({divisor}) * ({magnitude})"
    factor = f"{10**-scale:.{scale}f}"
    return f"try_cast(({unscaled_value})::decimal(30,0) * {factor} AS decimal({precision},{scale}))"


def seconds_sql(nanos: str) -> str:
    return f"(nullif({nanos}, -9223372036854775808)::decimal(19,0) * 0.000000001)::decimal(19,9)"


def session_manifest_sql(seasons: tuple[int, ...]) -> str:
    return f"""
    WITH listed AS (
        SELECT * FROM event_schedule WHERE NOT is_testing AND season_year IN {list(seasons)}
    ), attempts AS (
        SELECT season_year, round_number, min(event_name) AS event_name,
               unnest(['FP1', 'FP2', 'FP3', 'Q', 'SS', 'S', 'R']) AS session_type_code,
               unnest(range(1, 8))::int AS try_order
        FROM listed GROUP BY season_year, round_number
    ), planned AS (
        SELECT season_year, round_number, unnest(planned_sessions, recursive := true) FROM listed
    )
    SELECT season_year, round_number, session_type_code, try_order, event_name,
           count(planned.round_number) > 0 AS is_planned, min(session_start) AS session_start
    FROM attempts LEFT JOIN planned USING (season_year, round_number, session_type_code)
    GROUP BY ALL
    """


def box_plots_sql(races: str, key: str, points: str) -> str:
    """Build SQL for Tukey box plot statistics of ``points`` per ``key``, using sorted lists."""
    return f"""
    WITH sorted AS (
        SELECT {key}, list({points}::decimal(15,2) ORDER BY {points}) AS v, count(*) AS n,
               sum({points}) AS total, (count(*) + 1) // 2 AS half
        FROM ({races}) GROUP BY {key}
    ), boxes AS (
        SELECT *, (v[(half + 1) // 2] + v[half // 2 + 1]) * 0.5 AS low,
               (v[(n + 1) // 2] + v[n // 2 + 1]) * 0.5 AS mid,
               (v[-((half + 1) // 2)] + v[-(half // 2 + 1)]) * 0.5 AS high
        FROM sorted
    ), fenced AS (
        SELECT *, [x FOR x IN v IF x BETWEEN low - 1.5 * (high - low) AND high + 1.5 * (high - low)]
               AS inside
        FROM boxes
    )
    SELECT {key}, n AS races, total::decimal(15,2) AS total_points, inside[1] AS lower_whisker,
           low::decimal(16,3) AS lower_hinge, mid::decimal(16,3) AS median,
           high::decimal(16,3) AS upper_hinge, inside[-1] AS upper_whisker,
           n - len(inside) AS outliers
    FROM fenced
    """


SESSION_MANIFEST = session_manifest_sql((2024, 2025))

STAGED_RESULTS = f"""
SELECT ingest_seq, season_year::int AS season_year, round_number, session_type_code, event_name,
       session_start, driver_ref AS feed_driver_id,
       CASE WHEN regexp_full_match(r.driver_number, ' *[+-]?[0-9]+ *')
            THEN try_cast(r.driver_number AS smallint) END AS driver_number,
       first_name, last_name, full_name, abbreviation AS driver_abbreviation, country_code,
       team_ref AS feed_team_id, team_name,
       try_cast(round_even(result_position, 0) AS smallint) AS finish_position,
       try_cast(round_even(r.grid_position, 0) AS smallint) AS grid_position,
       classified_position,
       {seconds_sql("q1")} AS q1_seconds, {seconds_sql("q2")} AS q2_seconds,
       {seconds_sql("q3")} AS q3_seconds, {seconds_sql("race_time")} AS total_time_seconds,
       CASE WHEN regexp_full_match(status_text, '(?s)Finished|[+].*Lap.*') THEN 'finished'
            WHEN regexp_full_match(status_text, 'Did not start|DNS') THEN 'dns'
            WHEN regexp_full_match(status_text, 'Disqualified|DSQ|Excluded') THEN 'dsq'
            WHEN status_text <> '' THEN 'dnf' END AS outcome_status,
       status_text AS original_status,
       try_cast(points::varchar AS decimal(5,2)) AS points_scored,
       try_cast(round_even(laps, 0) AS smallint) AS laps_completed
FROM raw_session_results r
"""

_COUNTRY_SIGHTINGS = f"""
SELECT * FROM ({STAGED_RESULTS})
JOIN feed_lookups ON kind = 'country' AND feed_value = country_code AND country_code <> 'nan'
"""

_EVENT_SIGHTINGS = """
SELECT * FROM raw_session_results JOIN feed_lookups ON kind = 'event' AND feed_value = event_name
"""

_TYPE_ID = "list_position(['Q', 'S', 'R'], session_type_code)::bigint"
_TYPE_NAME = "['qualifying', 'sprint', 'race'][session_type_id]"

NEW_COUNTRIES = f"""
SELECT coalesce(min(mapped_name) FILTER (kind = 'country'), iso_code) AS country_name, iso_code
FROM feed_lookups
WHERE iso_code NOT IN (SELECT iso_code FROM countries)
GROUP BY iso_code
HAVING bool_or(kind = 'event') OR iso_code IN (SELECT iso_code FROM ({_COUNTRY_SIGHTINGS}))
"""

NEW_CONSTRUCTORS = f"""
SELECT DISTINCT team_name AS constructor_name, left(team_name, 50) AS short_name,
       (SELECT max(iso_code) FROM (FROM countries UNION BY NAME {NEW_COUNTRIES})
        WHERE iso_code = 'GB') AS licensed_iso_code
FROM raw_session_results
WHERE team_name <> 'nan' AND team_name NOT IN (SELECT constructor_name FROM constructors)
"""

NEW_DRIVERS = f"""
SELECT first_name, last_name, iso_code AS nationality_iso_code, driver_number AS permanent_number
FROM ({_COUNTRY_SIGHTINGS}) s
ANTI JOIN drivers d ON d.first_name = s.first_name AND d.last_name IS NOT DISTINCT FROM s.last_name
WHERE first_name <> 'nan'
QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY ingest_seq) = 1
"""

NEW_CIRCUITS = f"""
SELECT mapped_name AS circuit_name, city, iso_code, 5::decimal(5,3) AS length_km,
       NULL::smallint AS turns, 'clockwise' AS direction, 'permanent' AS circuit_type
FROM ({_EVENT_SIGHTINGS})
WHERE mapped_name NOT IN (SELECT circuit_name FROM circuits)
QUALIFY row_number() OVER (PARTITION BY mapped_name ORDER BY ingest_seq) = 1
"""

NEW_RACE_WEEKENDS = f"""
SELECT season_year || ' ' || event_name AS weekend_name, season_year::smallint AS season_year,
       round_number,
       (min(session_start) OVER (PARTITION BY season_year, round_number, event_name))::date
           AS start_date,
       mapped_name AS circuit_name
FROM ({_EVENT_SIGHTINGS}) ANTI JOIN race_weekends USING (season_year, round_number)
QUALIFY row_number() OVER (PARTITION BY season_year, round_number ORDER BY ingest_seq) = 1
"""

_STORED_SESSIONS = (
    "SELECT * FROM race_sessions JOIN race_weekends USING (race_weekend_id)"
)
_LOADED_WEEKENDS = f"FROM race_weekends UNION ALL BY NAME ({NEW_RACE_WEEKENDS})"
_LOADED_CONSTRUCTORS = f"FROM constructors UNION ALL BY NAME ({NEW_CONSTRUCTORS})"
_LOADED_DRIVERS = f"""
SELECT first_name, last_name, min(driver_id) AS driver_id
FROM (FROM drivers UNION ALL BY NAME ({NEW_DRIVERS})) GROUP BY ALL
"""

NEW_SESSIONS = f"""
SELECT season_year::smallint AS season_year, round_number, session_type_id,
       {_TYPE_NAME} AS session_type, min(session_start) AS start_datetime
FROM (SELECT *, {_TYPE_ID} AS session_type_id FROM raw_session_results)
SEMI JOIN ({_LOADED_WEEKENDS}) USING (season_year, round_number)
ANTI JOIN ({_STORED_SESSIONS}) USING (season_year, round_number, session_type_id)
WHERE session_type_id IS NOT NULL
GROUP BY ALL
"""

_FEED_RESULTS = f"""
SELECT ingest_seq, season_year, round_number, {_TYPE_ID} AS session_type_id, first_name, last_name,
       team_name AS constructor_name, grid_position AS start_position, finish_position,
       outcome_status, laps_completed AS total_laps_completed,
       coalesce(points_scored, 0)::decimal(5,2) AS points_scored
FROM ({STAGED_RESULTS}) WHERE session_type_code IN ('S', 'R') AND first_name <> 'nan'
"""

DATED_RESULTS = (
    f"SELECT * FROM session_results JOIN ({_STORED_SESSIONS}) USING (session_id)"
)
RACE_RESULTS = f"{DATED_RESULTS} WHERE session_type_id = 3"

NEW_SESSION_RESULTS = f"""
SELECT season_year::smallint AS season_year, round_number, {_TYPE_NAME} AS session_type,
       first_name, last_name, constructor_name, start_position, finish_position, outcome_status,
       total_laps_completed, points_scored
FROM ({_FEED_RESULTS})
JOIN ({_LOADED_DRIVERS}) USING (first_name, last_name)
SEMI JOIN ({_LOADED_WEEKENDS}) USING (season_year, round_number)
SEMI JOIN ({_LOADED_CONSTRUCTORS}) USING (constructor_name)
ANTI JOIN ({DATED_RESULTS}) USING (season_year, round_number, session_type_id, driver_id)
QUALIFY 1 = row_number() OVER (
    PARTITION BY season_year, round_number, session_type_id, first_name, last_name
    ORDER BY ingest_seq
)
"""

REJECTED_RESULTS = f"""
SELECT DISTINCT ingest_seq, r.season_year, r.round_number, session_type_code, event_name,
       r.first_name, r.last_name, country_code, team_name,
       CASE WHEN coalesce(r.first_name, 'nan') = 'nan' THEN 'no_first_name'
            WHEN w.round_number IS NULL THEN 'unknown_weekend'
            WHEN d.first_name IS NULL THEN 'unknown_driver'
            WHEN c.constructor_name IS NULL THEN 'unknown_constructor' END AS reason
FROM raw_session_results r
LEFT JOIN ({_LOADED_WEEKENDS}) w USING (season_year, round_number)
LEFT JOIN ({_LOADED_DRIVERS}) d USING (first_name, last_name)
LEFT JOIN ({_LOADED_CONSTRUCTORS}) c ON constructor_name = team_name
WHERE session_type_code IN ('S', 'R') AND reason IS NOT NULL
"""

FEED_LINEAGE = f"""
WITH resolved AS (
    SELECT DISTINCT ingest_seq, s.points_scored AS earlier_points,
           first_value(ingest_seq) OVER same AS first_seq,
           first_value(f.points_scored) OVER same AS first_points
    FROM (FROM ({_FEED_RESULTS}) ANTI JOIN ({REJECTED_RESULTS}) USING (ingest_seq)) f
    JOIN ({_LOADED_DRIVERS}) USING (first_name, last_name)
    LEFT JOIN ({DATED_RESULTS}) s USING (season_year, round_number, session_type_id, driver_id)
    WINDOW same AS (
        PARTITION BY season_year, round_number, session_type_id, first_name, last_name
        ORDER BY ingest_seq
    )
)
SELECT r.*, CASE WHEN session_type_code NOT IN ('S', 'R') THEN 'not_a_result'
                 WHEN reason IS NOT NULL THEN 'rejected'
                 WHEN earlier_points IS NOT NULL THEN 'already_stored'
                 WHEN ingest_seq = first_seq THEN 'loaded' ELSE 'later_version' END AS fate,
       reason, coalesce(earlier_points, first_points) AS stored_points
FROM (SELECT ingest_seq, season_year, round_number, session_type_code, count(*) AS copies
      FROM raw_session_results GROUP BY ALL) r
LEFT JOIN (SELECT ingest_seq, reason FROM ({REJECTED_RESULTS})) USING (ingest_seq)
LEFT JOIN resolved USING (ingest_seq)
"""

_NEW_ROWS = {
    "countries": NEW_COUNTRIES,
    "constructors": NEW_CONSTRUCTORS,
    "drivers": NEW_DRIVERS,
    "circuits": NEW_CIRCUITS,
    "race_weekends": NEW_RACE_WEEKENDS,
    "race_sessions": NEW_SESSIONS,
    "session_results": NEW_SESSION_RESULTS,
}

LOAD_COUNTS = " UNION ALL ".join(f"""
    SELECT *, rows_before + rows_added AS rows_after FROM (
        SELECT '{table}' AS table_name, {step} AS step,
               (SELECT count(*) FROM {table}) AS rows_before,
               (SELECT count(*) FROM ({query})) AS rows_added, 0::bigint AS rows_added_on_rerun
    )""" for step, (table, query) in enumerate(_NEW_ROWS.items(), 1))

LOADED_WEEKEND_TOTALS = f"""
WITH sessions AS (
    SELECT season_year, round_number, count(*) AS n
    FROM ({_STORED_SESSIONS} UNION ALL BY NAME ({NEW_SESSIONS})) GROUP BY ALL
), results AS (
    SELECT season_year, round_number, count(*) AS n, sum(points_scored) AS points
    FROM ({DATED_RESULTS} UNION ALL BY NAME ({NEW_SESSION_RESULTS})) GROUP BY ALL
)
SELECT season_year, round_number, weekend_name, race_weekend_id IS NULL AS is_new,
       coalesce(sessions.n, 0) AS sessions, coalesce(results.n, 0) AS results,
       coalesce(points, 0)::decimal(15,2) AS total_points
FROM ({_LOADED_WEEKENDS})
LEFT JOIN sessions USING (season_year, round_number)
LEFT JOIN results USING (season_year, round_number)
"""

DRIVER_REGISTRY = f"""
SELECT first_name, last_name, season_year::bigint AS added_in_season, ingest_seq AS first_ingest_seq
FROM ({_COUNTRY_SIGHTINGS}) WHERE first_name <> 'nan'
QUALIFY row_number() OVER (PARTITION BY first_name, last_name ORDER BY season_year, ingest_seq) = 1
"""

_MATCHED_DELIVERIES = f"""
SELECT session_id, driver_id, f.*
FROM ({_FEED_RESULTS}) f
JOIN ({_STORED_SESSIONS}) USING (season_year, round_number, session_type_id)
JOIN (SELECT first_name, last_name, min(driver_id) AS driver_id FROM drivers GROUP BY ALL)
    USING (first_name, last_name)
"""

_FEED_VALUES = """
constructor_id, start_position, finish_position, outcome_status, total_laps_completed, points_scored
"""

RESOLVED_DELIVERIES = f"""
SELECT session_id, driver_id, {_FEED_VALUES}, ingest_seq
FROM ({_MATCHED_DELIVERIES}) JOIN constructors USING (constructor_name)
"""

_IS_NEWEST = "row_number() OVER (PARTITION BY session_id, driver_id ORDER BY ingest_seq DESC) = 1"

IGNORED_CORRECTIONS = f"""
SELECT session_id, driver_id, ingest_seq,
       s.finish_position AS stored_finish, f.finish_position AS feed_finish,
       s.outcome_status AS stored_status, f.outcome_status AS feed_status,
       s.points_scored AS stored_points, f.points_scored AS feed_points
FROM session_results s
JOIN ({_MATCHED_DELIVERIES} QUALIFY {_IS_NEWEST}) f USING (session_id, driver_id)
WHERE stored_finish IS DISTINCT FROM feed_finish OR stored_status IS DISTINCT FROM feed_status
   OR stored_points <> feed_points
"""

CORRECTED_RESULTS = f"""
WITH versions AS (
    SELECT *, true AS is_stored FROM session_results
    UNION ALL BY NAME
    SELECT *, false AS is_stored FROM ({RESOLVED_DELIVERIES}) QUALIFY {_IS_NEWEST}
)
SELECT session_id, driver_id, {_FEED_VALUES},
       max(qualifying_position_before_penalties) OVER pair AS qualifying_position_before_penalties,
       max(fastest_lap_flag) OVER pair AS fastest_lap_flag,
       CASE WHEN NOT bool_or(is_stored) OVER pair THEN 'inserted'
            WHEN bool_or(is_stored) OVER (PARTITION BY session_id, driver_id, {_FEED_VALUES})
            THEN 'kept' ELSE 'updated' END AS merge_action
FROM versions
WINDOW pair AS (PARTITION BY session_id, driver_id)
QUALIFY is_stored = min(is_stored) OVER pair
"""

DISTINCT_RAW_VERSIONS = """
SELECT first_seq AS ingest_seq, last_ingest_seq, copies, season_year, round_number,
       session_type_code, first_name, last_name, team_name, status_text
FROM (
    SELECT * EXCLUDE (ingest_seq), min(ingest_seq) AS first_seq,
           max(ingest_seq) AS last_ingest_seq, count(*) AS copies
    FROM raw_session_results GROUP BY ALL
)
"""

DIM_DATE = """
SELECT strftime(d, '%Y%m%d')::int AS date_key, d::date AS full_date,
       rpad(dayname(d), 9, ' ') AS day_of_week, day(d)::smallint AS day_of_month,
       month(d)::smallint AS month_number, rpad(monthname(d), 9, ' ') AS month_name,
       quarter(d)::smallint AS quarter, year(d)::int AS year, year(d)::int AS season_year,
       false AS is_race_weekend, isodow(d) > 5 AS is_weekend
FROM range(DATE '2020-01-01', DATE '2027-01-01', INTERVAL 1 DAY) days(d)
"""

DIM_CIRCUIT = """
SELECT circuit_id AS circuit_id_natural, circuit_name, city, country_name AS country, length_km,
       turns, direction, circuit_type
FROM circuits JOIN countries USING (country_id)
"""

DIM_CONSTRUCTOR = """
SELECT constructor_id AS constructor_id_natural, constructor_name, short_name,
       country_name AS licensed_country,
       (SELECT h.country_name FROM countries h WHERE h.country_id = headquarters_country_id)
           AS headquarters_country,
       (SELECT engine_name FROM constructor_seasons s WHERE s.constructor_id = team.constructor_id
        ORDER BY season_year DESC NULLS FIRST, engine_name DESC NULLS LAST LIMIT 1)
           AS current_engine
FROM constructors team JOIN countries ON country_id = licensed_country_id
"""

DIM_DRIVER = """
SELECT driver_id AS driver_id_natural, first_name || ' ' || last_name AS full_name, first_name,
       last_name, country_name AS nationality, date_of_birth, permanent_number, debut_date,
       true AS is_active
FROM drivers JOIN countries ON country_id = nationality_country_id
"""

DIM_RACE_WEEKEND = """
SELECT race_weekend_id AS race_weekend_id_natural, weekend_name, season_year, round_number,
       is_sprint_weekend, strftime(start_date, '%Y%m%d')::int AS start_date_key,
       circuit_id AS circuit_key
FROM race_weekends
"""

DIM_SESSION = f"""
SELECT session_id AS session_id_natural, race_weekend_id AS race_weekend_key,
       strftime(start_datetime, '%Y%m%d')::int AS date_key, {_TYPE_NAME} AS session_type,
       session_type_id > 1 AS is_points_scoring, start_datetime
FROM race_sessions WHERE session_type_id IN (1, 2, 3)
"""

FACT_SESSION_RESULT = f"""
SELECT session_id AS session_key, driver_id AS driver_key, constructor_id AS constructor_key,
       race_weekend_id AS race_weekend_key, circuit_id AS circuit_key,
       strftime(start_datetime, '%Y%m%d')::int AS date_key, start_position, finish_position,
       qualifying_position_before_penalties,
       try_cast(finish_position::int - start_position AS smallint) AS position_delta,
       total_laps_completed, fastest_lap_flag, outcome_status = 'dnf' AS did_not_finish_flag,
       outcome_status = 'dsq' AS disqualified_flag, points_scored
FROM ({DATED_RESULTS}) SEMI JOIN circuits USING (circuit_id)
"""

REFRESHED_FACT_COUNTS = f"""
SELECT race_weekend_key, season_year,
       count(*) FILTER (coalesce(date_key, 0) < 20250701) AS rows_before,
       count(*) FILTER (date_key >= 20250701) AS rows_added, count(*) AS rows_after,
       sum(points_scored)::decimal(15,2) AS total_points
FROM ({FACT_SESSION_RESULT}) JOIN race_weekends ON race_weekend_id = race_weekend_key
GROUP BY ALL
"""

LATEST_PRICES = """
SELECT driver_id, price AS current_price, effective_from,
       count(*) OVER (PARTITION BY driver_id) AS changes_seen
FROM driver_price_changes
QUALIFY 1 = row_number() OVER (
    PARTITION BY driver_id ORDER BY effective_from DESC NULLS FIRST, price DESC NULLS LAST
)
"""

_NAMED_RACE_RESULTS = f"""
SELECT *, first_name || ' ' || last_name AS driver_name,
       finish_position::int - start_position AS delta
FROM ({RACE_RESULTS}) JOIN drivers USING (driver_id)
"""

_VALUE_MEASURES = f"""
count(*) AS races_run, sum(points_scored)::decimal(15,2) AS total_points,
{rounded_ratio_sql("sum(points_scored)", "count(*)", 6, 2)} AS avg_points_per_race,
count(*) FILTER (finish_position = 1) AS wins, count(*) FILTER (finish_position <= 3) AS podiums,
count(*) FILTER (outcome_status = 'dnf') AS dnfs,
{rounded_ratio_sql("sum(delta)", "count(delta)", 4, 2)} AS avg_position_change,
current_price,
{rounded_ratio_sql("sum(points_scored)", "current_price", 6, 2)} AS points_per_million,
CASE WHEN coalesce(current_price, 0) = 0 THEN 'No price'
     WHEN total_points * sign(current_price) > 20 * abs(current_price) THEN 'Undervalued'
     WHEN total_points * sign(current_price) > 10 * abs(current_price) THEN 'Fair value'
     ELSE 'Overvalued' END AS value_tier
"""

DRIVER_VALUE = f"""
SELECT driver_id, driver_name, season_year, {_VALUE_MEASURES}
FROM ({_NAMED_RACE_RESULTS}) LEFT JOIN ({LATEST_PRICES}) USING (driver_id)
GROUP BY driver_id, driver_name, season_year, current_price
"""

DRIVER_VALUE_AFTER_LOAD = f"""
SELECT driver_id AS stored_driver_id, first_name, last_name, season_year, {_VALUE_MEASURES}
FROM (
    {_NAMED_RACE_RESULTS}
    UNION ALL BY NAME
    SELECT *, finish_position::int - start_position AS delta
    FROM ({NEW_SESSION_RESULTS}) JOIN ({_LOADED_DRIVERS}) USING (first_name, last_name)
    WHERE session_type = 'race'
) LEFT JOIN ({LATEST_PRICES}) USING (driver_id)
GROUP BY driver_id, first_name, last_name, season_year, current_price
"""

DRIVER_RECENT_FORM = f"""
SELECT driver_id, driver_name, season_year, round_number, weekend_name, start_date, points_scored,
       finish_position, (sum(points_scored) OVER season)::decimal(15,2) AS cumulative_season_points,
       {rounded_ratio_sql("sum(points_scored) OVER recent", "count(*) OVER recent", 5, 2)}
           AS rolling_5_race_avg
FROM ({_NAMED_RACE_RESULTS})
WINDOW season AS (PARTITION BY driver_id, season_year ORDER BY round_number),
       recent AS (PARTITION BY driver_id, season_year ORDER BY round_number ROWS 4 PRECEDING)
"""

CONSTRUCTOR_PERFORMANCE = f"""
SELECT constructor_id, constructor_name, short_name, season_year, round_number, weekend_name,
       sum(points_scored)::decimal(15,2) AS constructor_race_points,
       min(finish_position) AS best_finish, count(*) FILTER (outcome_status = 'dnf') AS drivers_dnf
FROM ({RACE_RESULTS}) JOIN constructors USING (constructor_id)
GROUP BY ALL
"""

MODEL_ROW_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS model_name, '{layer}' AS layer, '{materialized}' AS "materialized",
           count(*) AS row_count
    FROM ({query})"""
    for name, layer, materialized, query in [
        ("dim_circuit", "olap", "table", DIM_CIRCUIT),
        ("dim_constructor", "olap", "table", DIM_CONSTRUCTOR),
        ("dim_date", "olap", "table", DIM_DATE),
        ("dim_driver", "olap", "table", DIM_DRIVER),
        ("dim_race_weekend", "olap", "table", DIM_RACE_WEEKEND),
        ("dim_session", "olap", "table", DIM_SESSION),
        ("fact_session_result", "olap", "table", FACT_SESSION_RESULT),
        ("stage_session_results", "staging", "view", STAGED_RESULTS),
        ("driver_value", "olap", "view", DRIVER_VALUE),
        ("driver_recent_form", "olap", "view", DRIVER_RECENT_FORM),
        ("constructor_performance", "olap", "view", CONSTRUCTOR_PERFORMANCE),
    ]
)

_PRICE_MARKS = f"""
SELECT season_year, driver_name, value_tier, avg(current_price) AS x, avg(total_points) AS y
FROM ({DRIVER_VALUE}) GROUP BY ALL HAVING x IS NOT NULL
"""

PRICE_VS_POINTS = f"""
SELECT driver_name, value_tier, x AS avg_price, y AS avg_total_points,
       CASE WHEN min(x) OVER () < max(x) OVER ()
            THEN regr_intercept(y, x) OVER () + regr_slope(y, x) OVER () * x END AS fitted_points
FROM ({_PRICE_MARKS}) WHERE season_year = 2025
"""

LINE_OF_Y_ON_X = """
count(*) AS n_points,
CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN 1 ELSE corr(y, x) ** 2 END
    AS r_squared
"""

PRICE_POINTS_TREND = (
    f"SELECT season_year, {LINE_OF_Y_ON_X} FROM ({_PRICE_MARKS}) GROUP BY ALL"
)

_REPORTED_RACES = f"SELECT * FROM ({CONSTRUCTOR_PERFORMANCE}) WHERE season_year = 2025"

CONSTRUCTOR_CONSISTENCY = f"""
SELECT *, row_number() OVER (ORDER BY total_points DESC, constructor_name) AS sort_rank
FROM ({box_plots_sql(_REPORTED_RACES, "constructor_name", "constructor_race_points")})
"""

CONSTRUCTOR_ROUND_MARKS = f"""
SELECT constructor_name, season_year, round_number, constructor_race_points,
       constructor_race_points NOT BETWEEN lower_whisker AND upper_whisker AS is_outlier,
       row_number() OVER (
           PARTITION BY constructor_name
           ORDER BY list_position({list(CHART_ROUND_ORDER)}, round_number) NULLS LAST, round_number
       ) AS mark_rank
FROM ({_REPORTED_RACES}) JOIN ({CONSTRUCTOR_CONSISTENCY}) USING (constructor_name)
"""

FORM_TRAJECTORY = f"""
WITH form AS ({DRIVER_RECENT_FORM}), chosen AS (
    SELECT driver_name FROM form WHERE season_year = 2025 AND driver_name IS NOT NULL
    GROUP BY driver_name ORDER BY sum(points_scored) DESC, driver_name LIMIT 7
)
SELECT driver_name, round_number, count(*) AS races, avg(rolling_5_race_avg) AS avg_rolling_points
FROM form SEMI JOIN chosen USING (driver_name) GROUP BY ALL
"""
