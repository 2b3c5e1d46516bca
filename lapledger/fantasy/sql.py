"""DuckDB reference queries for testing the fantasy recommendations and optimizer inputs."""

from lapledger.analytics.sql import PRICED_RACE_RESULTS
from lapledger.plans.sql import DRIVER_RECENT_FORM, DRIVER_VALUE

PRICED_DRIVERS = f"SELECT * FROM ({DRIVER_VALUE}) WHERE current_price > 0"

TOP_VALUE_PICKS = f"""
SELECT season_year, (floor(current_price)::int // 5 * 5) AS price_band,
       (row_number() OVER (
           PARTITION BY season_year, price_band
           ORDER BY (100 * total_points)::bigint / (100 * current_price)::bigint DESC,
                    total_points DESC, driver_id
       ))::int AS pick_rank,
       driver_id, driver_name, total_points, current_price, points_per_million
FROM ({PRICED_DRIVERS}) QUALIFY pick_rank <= 10
"""

VALUE_FRONTIER = f"""
WITH offers AS ({PRICED_DRIVERS})
SELECT season_year, own.driver_id, own.current_price, own.total_points,
       other.driver_id AS best_driver_id,
       (other.total_points - own.total_points)::decimal(15,2) AS points_forgone,
       points_forgone = 0 AND other.current_price = own.current_price AS on_frontier
FROM offers own JOIN offers other USING (season_year)
WHERE other.current_price <= own.current_price
QUALIFY 1 = row_number() OVER (
    PARTITION BY season_year, own.driver_id
    ORDER BY other.total_points DESC, other.current_price, other.driver_id
)
"""

BACKTEST_CANDIDATES = f"""
SELECT season_year, round_number, driver_id, form, price, points_scored
FROM ({PRICED_RACE_RESULTS})
JOIN (
    SELECT driver_id, season_year, round_number,
           lag(rolling_5_race_avg) OVER (PARTITION BY driver_id, season_year ORDER BY round_number)
               AS form
    FROM ({DRIVER_RECENT_FORM})
) USING (driver_id, season_year, round_number)
WHERE form IS NOT NULL AND price > 0
"""

VALUE_TIER_PERSISTENCE = f"""
WITH priced AS ({PRICED_DRIVERS})
SELECT a.season_year, a.value_tier, b.value_tier AS next_tier, count(*) AS drivers,
       avg(b.total_points - a.total_points) AS avg_points_change,
       count(*) / sum(count(*)) OVER (PARTITION BY a.season_year, a.value_tier) AS tier_share
FROM priced a LEFT JOIN priced b ON b.driver_id = a.driver_id AND b.season_year = a.season_year + 1
GROUP BY a.season_year, a.value_tier, b.value_tier
"""

ODDS_AGAINST_RESULTS = f"""
WITH closing AS (
    SELECT *, coalesce(finish_position = 1, false)::int AS won
    FROM ({PRICED_RACE_RESULTS}) JOIN win_quotes USING (session_id, driver_id)
    WHERE quoted_at < start_datetime AND win_price > 0 AND win_price < 1
    QUALIFY 1 = row_number() OVER (
        PARTITION BY session_id, driver_id ORDER BY quoted_at DESC, win_price DESC
    )
), chances AS (
    SELECT *, win_price / greatest(sum(win_price) OVER (PARTITION BY session_id), 1) AS chance
    FROM closing
)
SELECT driver_id, first_name || ' ' || last_name AS driver_name, season_year,
       count(*) AS quoted_races, sum(won)::bigint AS wins, sum(chance) AS expected_wins,
       avg((won - chance) ** 2) AS brier_score,
       sum(won - chance) / nullif(sqrt(sum(chance * (1 - chance))), 0) AS surprise,
       CASE WHEN surprise > 2 THEN 'underrated' WHEN surprise < -2 THEN 'overrated'
            ELSE 'as expected' END AS verdict,
       avg(points_scored) AS avg_points, avg(price) FILTER (price > 0) AS avg_price
FROM chances JOIN drivers USING (driver_id)
GROUP BY driver_id, first_name, last_name, season_year
"""
