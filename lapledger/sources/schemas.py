"""Schema definitions for every source table, grouped by layer."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

RAW_RESULTS: Schema = {
    "ingest_seq": "bigint",
    "season_year": "bigint",
    "round_number": "bigint",
    "session_type_code": "string",
    "event_name": "string",
    "session_start": "timestamp_ntz",
    "driver_ref": "string",
    "driver_number": "string",
    "first_name": "string",
    "last_name": "string",
    "full_name": "string",
    "abbreviation": "string",
    "country_code": "string",
    "team_ref": "string",
    "team_name": "string",
    "result_position": "double",
    "grid_position": "double",
    "classified_position": "string",
    "q1": "bigint",
    "q2": "bigint",
    "q3": "bigint",
    "race_time": "bigint",
    "status_text": "string",
    "points": "double",
    "laps": "double",
}

LAYERS: Mapping[str, Mapping[str, Schema]] = {
    "raw": {
        "raw_session_results": RAW_RESULTS,
        "event_schedule": {
            "season_year": "int",
            "round_number": "bigint",
            "event_name": "string",
            "is_testing": "boolean",
            "planned_sessions": (
                "array<struct<session_type_code:string,session_start:timestamp_ntz>>"
            ),
        },
        "feed_lookups": {
            "kind": "string",
            "feed_value": "string",
            "mapped_name": "string",
            "city": "string",
            "iso_code": "string",
        },
    },
    "oltp": {
        "countries": {
            "country_id": "bigint",
            "country_name": "string",
            "iso_code": "string",
        },
        "constructors": {
            "constructor_id": "bigint",
            "constructor_name": "string",
            "short_name": "string",
            "licensed_country_id": "bigint",
            "headquarters_country_id": "bigint",
        },
        "drivers": {
            "driver_id": "bigint",
            "first_name": "string",
            "last_name": "string",
            "nationality_country_id": "bigint",
            "permanent_number": "smallint",
            "date_of_birth": "date",
            "debut_date": "date",
        },
        "circuits": {
            "circuit_id": "bigint",
            "circuit_name": "string",
            "city": "string",
            "country_id": "bigint",
            "length_km": "decimal(5,3)",
            "turns": "smallint",
            "direction": "string",
            "circuit_type": "string",
        },
        "race_weekends": {
            "race_weekend_id": "bigint",
            "weekend_name": "string",
            "season_year": "smallint",
            "round_number": "bigint",
            "start_date": "date",
            "circuit_id": "bigint",
            "is_sprint_weekend": "boolean",
        },
        "race_sessions": {
            "session_id": "bigint",
            "race_weekend_id": "bigint",
            "session_type_id": "bigint",
            "start_datetime": "timestamp_ntz",
        },
        "session_results": {
            "session_id": "bigint",
            "driver_id": "bigint",
            "constructor_id": "bigint",
            "start_position": "smallint",
            "finish_position": "smallint",
            "outcome_status": "string",
            "total_laps_completed": "smallint",
            "points_scored": "decimal(5,2)",
            "qualifying_position_before_penalties": "smallint",
            "fastest_lap_flag": "boolean",
        },
        "constructor_seasons": {
            "constructor_id": "bigint",
            "season_year": "smallint",
            "engine_name": "string",
        },
        "driver_price_changes": {
            "driver_id": "bigint",
            "price": "decimal(5,2)",
            "effective_from": "timestamp_ntz",
        },
    },
    "external": {
        "constructor_price_changes": {
            "constructor_id": "bigint",
            "price": "decimal(5,2)",
            "effective_from": "timestamp_ntz",
        },
        "win_quotes": {
            "session_id": "bigint",
            "driver_id": "bigint",
            "quoted_at": "timestamp_ntz",
            "win_price": "decimal(4,3)",
        },
        "historical_results": {
            "archive_seq": "bigint",
            "season_year": "bigint",
            "round_number": "bigint",
            "session_type_code": "string",
            "event_name": "string",
            "session_start": "timestamp_ntz",
            "results": (
                "array<struct<first_name:string,last_name:string,driver_number:string,"
                "country_code:string,team_name:string,grid_position:int,result_position:int,"
                "status_text:string,points:double,laps:int>>"
            ),
        },
    },
}

SCHEMAS: Mapping[str, Schema] = {
    **LAYERS["raw"],
    **LAYERS["oltp"],
    **LAYERS["external"],
}

ID_COLUMNS = {
    "countries": "country_id",
    "constructors": "constructor_id",
    "drivers": "driver_id",
    "circuits": "circuit_id",
    "race_weekends": "race_weekend_id",
    "race_sessions": "session_id",
}

# The columns that identify a row of each normalized table without its surrogate key.
NATURAL_KEYS = {
    "countries": ["iso_code"],
    "constructors": ["constructor_name"],
    "drivers": ["first_name", "last_name"],
    "circuits": ["circuit_name"],
    "race_weekends": ["season_year", "round_number"],
    "race_sessions": ["race_weekend_id", "session_type_id"],
    "session_results": ["session_id", "driver_id"],
    "constructor_seasons": ["constructor_id", "season_year"],
    "driver_price_changes": ["driver_id", "effective_from"],
}

# Each child table's foreign keys and the parent tables they reference.
FOREIGN_KEYS = {
    "circuits": {"country_id": "countries"},
    "constructors": {
        "licensed_country_id": "countries",
        "headquarters_country_id": "countries",
    },
    "drivers": {"nationality_country_id": "countries"},
    "race_weekends": {"circuit_id": "circuits"},
    "race_sessions": {"race_weekend_id": "race_weekends"},
    "session_results": {
        "session_id": "race_sessions",
        "driver_id": "drivers",
        "constructor_id": "constructors",
    },
    "constructor_seasons": {"constructor_id": "constructors"},
    "driver_price_changes": {"driver_id": "drivers"},
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def ddl(schema: Schema) -> str:
    """Format a schema as a Spark DDL string."""
    return ", ".join(f"{column} {data_type}" for column, data_type in schema.items())


def check_schema(df: DataFrame, table: str) -> None:
    """Raise ``SchemaMismatch`` listing any missing or mistyped columns. Extra columns are allowed."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{column} should be {data_type} but is {actual_types.get(column, 'missing')}"
        for column, data_type in SCHEMAS[table].items()
        if actual_types.get(column) != data_type
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast columns to a table's schema, filling missing columns with typed nulls."""
    input_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({column if column in input_cols else 'NULL'} AS {data_type}) AS {column}"
            for column, data_type in SCHEMAS[table].items()
        )
    )
