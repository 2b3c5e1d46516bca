"""Audits of the normalized tables' integrity constraints, which Parquet does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapledger.functions.numbers import coalesce_zero
from lapledger.operators.keyed import union_all
from lapledger.sources.schemas import FOREIGN_KEYS, ID_COLUMNS, NATURAL_KEYS, SCHEMAS
from lapledger.sources.tables import TableProvider

_FOREIGN_KEY_COLUMNS = ["child_table", "child_column", "parent_table"]


def foreign_key_audit(tables: TableProvider) -> DataFrame:
    """Count the null and orphaned rows for each foreign key. Inner joins would drop these rows.

    Rows are pre-aggregated by key value, then all foreign keys are checked in a single join.
    """
    fk_structs = {
        (child, column): F.struct(*map(F.lit, (child, column, parent))).cast(
            "struct<child_table:string,child_column:string,parent_table:string>"
        )
        for child, keys in FOREIGN_KEYS.items()
        for column, parent in keys.items()
    }
    fk_values = union_all(
        tables[child].select(fk_struct.alias("link"), F.col(column).alias("id"))
        for (child, column), fk_struct in fk_structs.items()
    )
    parent_ids = union_all(
        tables[parent].select(
            F.lit(parent).alias("parent_table"), F.col(column).alias("id")
        )
        for parent, column in ID_COLUMNS.items()
    )
    value_counts = (
        fk_values.select("link.*", "id")
        .groupBy(*_FOREIGN_KEY_COLUMNS, "id")
        .count()
        .join(
            parent_ids.withColumn("is_known", F.lit(True)),
            ["parent_table", "id"],
            "left",
        )
    )
    placeholder_rows = fk_values.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(*fk_structs.values()))
    )
    row_count = F.col("count")
    is_null = F.col("id").isNull()
    is_orphan = ~is_null & F.col("is_known").isNull()
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(*_FOREIGN_KEY_COLUMNS)
        .agg(
            coalesce_zero(F.sum(row_count)).alias("child_rows"),
            coalesce_zero(F.sum(F.when(is_null, row_count))).alias("null_rows"),
            coalesce_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
        )
    )


def natural_key_audit(tables: TableProvider) -> DataFrame:
    """Count the duplicate natural keys in each table, treating nulls as equal.

    A duplicate key is ``conflicting`` if its rows are not identical. Loads and views then have to
    break the tie, using the lowest ID, the highest price or the greatest engine name.
    """

    def audit_table(table: str, key: list[str]) -> DataFrame:
        non_key_values = F.struct(
            *(column for column in SCHEMAS[table] if column not in key)
        )
        key_stats = (
            tables[table]
            .groupBy(*key)
            .agg(
                F.count("*").alias("copies"),
                (F.min(non_key_values) != F.max(non_key_values)).alias("differ"),
            )
        )
        return key_stats.agg(
            F.lit(table).alias("table_name"),
            F.lit(", ".join(key)).alias("natural_key"),
            coalesce_zero(F.sum("copies")).alias("table_rows"),
            F.count("*").alias("distinct_keys"),
            F.count_if(F.col("copies") > 1).alias("repeated_keys"),
            F.count_if("differ").alias("conflicting_keys"),
            coalesce_zero(F.max("copies")).alias("most_rows_per_key"),
        )

    return union_all(audit_table(table, key) for table, key in NATURAL_KEYS.items())


def classification_audit(session_results: DataFrame) -> DataFrame:
    """Count the inconsistencies in each session's stored results.

    Rejected rows cause ``missing_places``, and corrections applied to only some drivers cause
    ``shared_places``. ``overpaid_places`` counts positions that score more than a better position,
    and ``unearned_scores`` counts results with points despite a disqualification or a non-start.
    The window processes one row per position, regardless of how many drivers share it.
    """
    finish = F.col("finish_position")
    points = F.col("points_scored")
    place = F.col("place")
    is_unearned = F.col("outcome_status").isin("dsq", "dns") & (points > 0)
    place_stats = session_results.groupBy(
        "session_id", F.when(finish > 0, finish).alias("place")
    ).agg(
        F.count("*").alias("cars"),
        F.min(F.when(finish > 0, points)).alias("least_points"),
        F.max(points).alias("most_points"),
        F.count_if(is_unearned).alias("unearned"),
    )
    window = Window.partitionBy("session_id").orderBy(place)
    min_points_ahead = F.min("least_points").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    violation_counts = {
        "missing_places": coalesce_zero(F.max(place)) - F.count(place),
        "shared_places": F.count_if(place.isNotNull() & (F.col("cars") > 1)),
        "overpaid_places": F.count_if("is_overpaid"),
        "unearned_scores": F.sum("unearned"),
    }
    return (
        place_stats.withColumn("is_overpaid", F.col("most_points") > min_points_ahead)
        .groupBy("session_id")
        .agg(
            F.sum("cars").alias("results"),
            coalesce_zero(F.sum(F.when(place.isNull(), F.col("cars")))).alias(
                "unplaced_results"
            ),
            *(count.alias(name) for name, count in violation_counts.items()),
            (sum(violation_counts.values()) == 0).alias("is_plausible"),
        )
    )
