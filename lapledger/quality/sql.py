"""Independent DuckDB SQL implementations of the audits, used as reference queries in tests."""

from lapledger.plans.sql import (
    LATEST_PRICES,
    RACE_RESULTS,
    REJECTED_RESULTS,
    STAGED_RESULTS,
)
from lapledger.sources.schemas import FOREIGN_KEYS, ID_COLUMNS, NATURAL_KEYS

SESSION_LOAD_AUDIT = """
WITH arrived AS (
    SELECT season_year, round_number, session_type_code, count(*) AS n,
           count(DISTINCT ingest_seq) AS deliveries,
           count(DISTINCT (first_name, last_name))
               FILTER (first_name <> 'nan' AND last_name IS NOT NULL) AS people,
           min(ingest_seq) AS first_ingest_seq, max(ingest_seq) AS last_ingest_seq
    FROM raw_session_results GROUP BY ALL
), planned AS (
    SELECT DISTINCT season_year::bigint AS season_year, round_number, session_type_code,
           true AS is_planned
    FROM (SELECT season_year, round_number, unnest(planned_sessions, recursive := true)
          FROM event_schedule)
    SEMI JOIN arrived USING (season_year, round_number)
    WHERE session_type_code IS NOT NULL
)
SELECT season_year, round_number, session_type_code, coalesce(n, 0) AS raw_rows,
       coalesce(deliveries, 0) AS distinct_rows, coalesce(people, 0) AS named_drivers,
       first_ingest_seq, last_ingest_seq,
       CASE WHEN n IS NULL THEN 'missing' WHEN is_planned THEN 'loaded' ELSE 'unplanned' END
           AS load_state
FROM arrived FULL JOIN planned USING (season_year, round_number, session_type_code)
"""

ROUND_COVERAGE = f"""
SELECT season_year::bigint AS season_year, round_number, coalesce(s.n, 0) AS schedule_rows,
       coalesce(f.n, 0) AS raw_race_rows, coalesce(w.n, 0) AS stored_weekends,
       coalesce(r.n, 0) AS stored_race_results,
       CASE WHEN r.n > 0 THEN NULL WHEN loadable THEN 'load' WHEN f.n > 0 THEN 'blocked'
            ELSE 'extract' END AS next_step,
       CASE WHEN next_step = 'blocked' THEN furthest END AS blocked_by
FROM (SELECT season_year, round_number, count(*) AS n, bool_or(reason IS NULL) AS loadable,
             coalesce(min(reason) FILTER (reason LIKE 'unknown%'), min(reason)) AS furthest
      FROM raw_session_results
      LEFT JOIN (SELECT ingest_seq, reason FROM ({REJECTED_RESULTS})) USING (ingest_seq)
      WHERE session_type_code = 'R' GROUP BY season_year, round_number) f
FULL JOIN (SELECT season_year, round_number, count(*) AS n FROM event_schedule
           WHERE NOT is_testing GROUP BY ALL) s USING (season_year, round_number)
FULL JOIN (SELECT season_year, round_number, count(*) AS n FROM race_weekends
           GROUP BY ALL) w USING (season_year, round_number)
FULL JOIN (SELECT season_year, round_number, count(*) AS n FROM ({RACE_RESULTS})
           GROUP BY ALL) r USING (season_year, round_number)
"""

_CAST_PROBLEMS = {
    "driver_number": """
        WHEN NOT regexp_full_match(driver_number, ' *[+-]?[0-9]+ *') THEN 'malformed'
        WHEN try_cast(driver_number AS double) NOT BETWEEN -32768 AND 32767 THEN 'out_of_range'""",
    "points": "WHEN NOT isnan(points) AND abs(points) >= 999.995 THEN 'out_of_range'",
    **{
        column: f"""
        WHEN NOT isnan({column}) AND ({column} < -32768.5 OR {column} >= 32767.5)
        THEN 'out_of_range'"""
        for column in ("result_position", "grid_position", "laps")
    },
}

UNCASTABLE_CELLS = " UNION ".join(
    f"""
    SELECT ingest_seq, '{column}' AS column_name, CASE {cases} END AS problem, season_year,
           round_number, session_type_code
    FROM raw_session_results WHERE problem IS NOT NULL"""
    for column, cases in _CAST_PROBLEMS.items()
)

UNMAPPED_FEED_VALUES = """
SELECT kind, feed_value, count(*) AS raw_rows,
       count(DISTINCT (season_year, round_number, session_type_code)) AS sessions,
       min(ingest_seq) AS first_ingest_seq
FROM (
    SELECT *, 'country' AS kind, country_code AS feed_value FROM raw_session_results
    WHERE country_code <> 'nan'
    UNION ALL
    SELECT *, 'event', event_name FROM raw_session_results
) ANTI JOIN feed_lookups USING (kind, feed_value)
GROUP BY ALL
"""

STATUS_BUCKETS = f"""
SELECT season_year::bigint AS season_year, original_status, outcome_status,
       count(*) AS result_rows, count(*) FILTER (points_scored > 0) AS scoring_rows,
       count(*) / sum(count(*)) OVER (PARTITION BY season_year) AS season_share
FROM (SELECT DISTINCT * FROM ({STAGED_RESULTS}) WHERE session_type_code IN ('S', 'R'))
GROUP BY season_year, original_status, outcome_status
"""

FREQUENT_FEED_VALUES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS feed_value, count(*) AS approx_rows,
           (sum(count(*)) OVER ())::bigint AS total_rows
    FROM raw_session_results GROUP BY {column}
    QUALIFY {column} IS NOT NULL AND 100 * approx_rows >= total_rows"""
    for column in ("team_name", "event_name", "country_code")
)

FOREIGN_KEY_AUDIT = " UNION ALL ".join(
    f"""
    SELECT '{child}' AS child_table, '{column}' AS child_column, '{parent}' AS parent_table,
           count(*) AS child_rows, count(*) - count(c.{column}) AS null_rows,
           count(c.{column}) FILTER (p.{ID_COLUMNS[parent]} IS NULL) AS orphan_rows,
           count(DISTINCT c.{column}) FILTER (p.{ID_COLUMNS[parent]} IS NULL) AS orphan_ids
    FROM {child} c LEFT JOIN {parent} p ON p.{ID_COLUMNS[parent]} = c.{column}"""
    for child, keys in FOREIGN_KEYS.items()
    for column, parent in keys.items()
)

DRIVER_IDENTITIES = """
WITH RECURSIVE spellings AS (
    SELECT driver_ref, first_name, last_name, count(DISTINCT ingest_seq) AS alias_rows,
           min(ingest_seq) AS first_seen
    FROM raw_session_results
    WHERE driver_ref NOT IN ('', 'nan', 'None') AND first_name NOT IN ('', 'nan', 'None')
      AND last_name NOT IN ('', 'nan', 'None')
    GROUP BY ALL
), reach(driver_ref, other_ref) AS (
    SELECT driver_ref, driver_ref FROM spellings
    UNION
    SELECT reach.driver_ref, b.driver_ref
    FROM reach JOIN spellings a ON a.driver_ref = other_ref
    JOIN spellings b USING (first_name, last_name)
)
SELECT driver_ref, first_name, last_name, alias_rows, identity_ref,
       count(*) OVER (PARTITION BY identity_ref) AS aliases,
       first_value(first_name) OVER best AS preferred_first_name,
       first_value(last_name) OVER best AS preferred_last_name
FROM spellings
JOIN (SELECT driver_ref, min(other_ref) AS identity_ref FROM reach GROUP BY ALL) USING (driver_ref)
WINDOW best AS (PARTITION BY identity_ref ORDER BY alias_rows DESC, first_seen)
"""

NATURAL_KEY_AUDIT = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{", ".join(key)}' AS natural_key,
           coalesce(sum(n), 0)::bigint AS table_rows, count(*) AS distinct_keys,
           count(*) FILTER (n > 1) AS repeated_keys,
           count(*) FILTER (versions > 1) AS conflicting_keys,
           coalesce(max(n), 0) AS most_rows_per_key
    FROM (SELECT count(*) AS n, count(DISTINCT t) AS versions
          FROM {table} t GROUP BY {", ".join(key)})
    """ for table, key in NATURAL_KEYS.items())

CLASSIFICATION_AUDIT = """
WITH placed AS (FROM session_results WHERE finish_position > 0), compared AS (
    SELECT session_id,
           count(DISTINCT a.finish_position)
               FILTER (a.finish_position = b.finish_position AND a.driver_id <> b.driver_id)
               AS tied,
           count(DISTINCT a.finish_position)
               FILTER (a.finish_position > b.finish_position AND a.points_scored > b.points_scored)
               AS overpaid,
           max(a.finish_position) - count(DISTINCT a.finish_position) AS gaps
    FROM placed a JOIN placed b USING (session_id) GROUP BY ALL
), counted AS (
    SELECT session_id, count(*) AS results,
           count(*) FILTER (coalesce(finish_position, 0) <= 0) AS unplaced_results,
           count(*) FILTER (outcome_status IN ('dsq', 'dns') AND points_scored > 0) AS unearned
    FROM session_results GROUP BY ALL
)
SELECT session_id, results, unplaced_results, coalesce(gaps, 0) AS missing_places,
       coalesce(tied, 0) AS shared_places, coalesce(overpaid, 0) AS overpaid_places,
       unearned AS unearned_scores,
       missing_places + shared_places + overpaid_places + unearned = 0 AS is_plausible
FROM counted LEFT JOIN compared USING (session_id)
"""

TEAM_NAME_LINEAGE = """
SELECT team_ref, team_name, row_number() OVER by_debut AS name_order,
       lag(team_name) OVER by_debut AS previous_name, min(season_year) AS first_season,
       max(season_year) AS last_season, count(DISTINCT (season_year, round_number)) AS weekends,
       min(constructor_id) AS constructor_id
FROM raw_session_results LEFT JOIN constructors ON constructor_name = team_name
WHERE team_ref NOT IN ('', 'nan', 'None') AND team_name NOT IN ('', 'nan', 'None')
GROUP BY team_ref, team_name
WINDOW by_debut AS (PARTITION BY team_ref ORDER BY min((season_year, round_number)), team_name)
"""

FEED_ENTRANTS = f"""
SELECT first_name, last_name, country_code, team_name, driver_number, ingest_seq
FROM ({STAGED_RESULTS})
QUALIFY 1 = row_number() OVER (
    PARTITION BY first_name, last_name, country_code, team_name ORDER BY ingest_seq
)
"""

FEED_SESSIONS = """
SELECT season_year, round_number, session_type_code, event_name, min(ingest_seq) AS ingest_seq,
       min(session_start) AS session_start
FROM raw_session_results GROUP BY ALL
"""

NAMED_DELIVERIES = f"""
SELECT DISTINCT * REPLACE (season_year::bigint AS season_year) FROM ({STAGED_RESULTS})
WHERE first_name <> 'nan' AND last_name IS NOT NULL
"""

PARTITION_BY_RESULT = (
    "PARTITION BY season_year, round_number, session_type_code, first_name, last_name"
)

FIRST_VERSIONS = f"""
SELECT * FROM ({NAMED_DELIVERIES}) QUALIFY row_number() OVER ({PARTITION_BY_RESULT} ORDER BY ingest_seq) = 1
"""

FIRST_DELIVERIES = f"""
SELECT season_year, round_number, session_type_code, first_name, last_name, ingest_seq, team_name,
       finish_position, outcome_status, points_scored
FROM ({FIRST_VERSIONS}) WHERE session_type_code IN ('S', 'R')
"""

COUNTED_RESULTS = f"""
SELECT season_year, round_number, weekend_name, session_id, driver_id, constructor_id,
       start_position, finish_position, outcome_status, total_laps_completed, points_scored
FROM ({RACE_RESULTS})
"""

CURRENT_PRICES = f"SELECT driver_id, current_price FROM ({LATEST_PRICES})"
