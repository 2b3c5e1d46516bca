"""Compare deterministic queries with independent SQL reference implementations."""

import pytest

from lapledger.analytics import queries as analytics
from lapledger.plans import queries as plans
from lapledger.plans import sql as plans_sql
from lapledger.quality import queries as quality
from lapledger.sources.schemas import ID_COLUMNS
from lapledger.sources.tables import SourceFolder
from lapledger.streaming import queries as streaming
from tests.support import assert_matches_sql

# Queries that switch execution plans for large tables or groups too large for a single task.
SIZE_AWARE_QUERIES = [
    plans.load_restart_after_stop,
    plans.refresh_fact_incremental,
    plans.driver_recent_form,
    plans.price_vs_points,
    plans.form_trajectory,
    plans.constructor_consistency,
    plans.constructor_round_marks,
    quality.driver_identity_clusters,
    quality.team_name_lineage,
    analytics.driver_standings,
    analytics.constructor_standings,
    analytics.constructor_recent_form,
    analytics.qualifying_gap_to_pole,
    analytics.driver_seat_stints,
    analytics.scoring_streaks,
    analytics.form_movers,
    analytics.teammate_head_to_head,
    analytics.teammate_networks,
    analytics.driver_price_history,
    analytics.value_at_race_time,
    analytics.price_reaction_to_results,
    streaming.stream_load_results,
    streaming.stream_driver_form,
    streaming.stream_correction_alerts,
    streaming.stream_qualifying_race_pairs,
]

ENTITY_LOADS = {
    "countries": (plans.load_countries, plans_sql.NEW_COUNTRIES),
    "constructors": (plans.load_constructors, plans_sql.NEW_CONSTRUCTORS),
    "drivers": (plans.load_drivers, plans_sql.NEW_DRIVERS),
    "circuits": (plans.load_circuits, plans_sql.NEW_CIRCUITS),
    "race_weekends": (plans.load_race_weekends, plans_sql.NEW_RACE_WEEKENDS),
    "race_sessions": (plans.load_sessions, plans_sql.NEW_SESSIONS),
}


@pytest.mark.parametrize("table", ENTITY_LOADS)
def test_load_inserts_expected_entities_with_new_unique_ids(spark, data_dir, table):
    (query, reference_sql), id_column = ENTITY_LOADS[table], ID_COLUMNS[table]
    inserted_df = query(spark, data_dir)
    assert_matches_sql(inserted_df.drop(id_column), data_dir, reference_sql)

    new_ids = [row[id_column] for row in inserted_df.collect()]
    max_existing_id = (
        SourceFolder(spark, data_dir)[table].groupBy().max(id_column).first()[0]
    )
    assert len(set(new_ids)) == len(new_ids)
    assert all(new_id > max_existing_id for new_id in new_ids)
