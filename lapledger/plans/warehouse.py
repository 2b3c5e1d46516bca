"""The warehouse layers under one root directory, and the refresh that runs their stages in order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger.plans import reports, views
from lapledger.plans.extract import RAW_TABLE
from lapledger.plans.filing import (
    RESULTS_TABLE,
    partitioning_is_current,
    replace_results,
)
from lapledger.plans.load import NORMALIZED_TABLES, load, write_load
from lapledger.plans.reports import REPORT_SEASONS, SeasonRange
from lapledger.plans.staging import STAGING_VIEW, stage_session_results
from lapledger.plans.star import STAR_TABLES, read_model, update_star
from lapledger.runtime.scratch import scratch_scope
from lapledger.sources.lookups import default_lookups
from lapledger.sources.schemas import LAYERS
from lapledger.sources.store import Snapshot, Store
from lapledger.sources.tables import SourceFolder, TableProvider, empty_table, publish

# Maps each published name to its layer and object type (table or view).
PUBLISHED = {
    RAW_TABLE: ("raw", "table"),
    STAGING_VIEW: ("staging", "view"),
    **dict.fromkeys(NORMALIZED_TABLES, ("oltp", "table")),
    **dict.fromkeys(STAR_TABLES, ("olap", "table")),
    **dict.fromkeys(views.ANALYTIC_VIEWS, ("olap", "view")),
    "price_vs_points": ("report", "view"),
    "constructor_consistency": ("report", "view"),
    "form_trajectory": ("report", "view"),
}

_LOADED_UP_TO = "loaded_raw_version"
_REPORT_CHOICES = "report_choices"


def publish_models(
    raw: DataFrame, normalized: TableProvider, star: Snapshot
) -> dict[str, DataFrame]:
    """Register the star schema tables, the staging view and the analytic views for SQL queries."""
    models = {model: read_model(star, model) for model in STAR_TABLES}
    models[STAGING_VIEW] = stage_session_results(raw)
    models |= {name: view(normalized) for name, view in views.ANALYTIC_VIEWS.items()}
    return {name: publish(df, name) for name, df in models.items()}


def report_datasets(
    normalized: TableProvider,
    seasons: SeasonRange = REPORT_SEASONS,
    driver_names: Sequence[str] | None = None,
    as_view: bool = False,
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each report dataset. The form chart defaults to the top scorers."""
    filtered_tables = reports.filter_tables_by_seasons(normalized, seasons)
    return {
        "price_vs_points": lambda: reports.price_vs_points(
            views.driver_value(filtered_tables), seasons, as_view
        ),
        "constructor_consistency": lambda: reports.constructor_consistency(
            views.constructor_performance(filtered_tables), seasons, as_view
        ),
        "form_trajectory": lambda: reports.form_trajectory(
            normalized,
            driver_names or reports.top_scorers(normalized, seasons),
            None,
            as_view,
        ),
    }


def write_reports(
    store: Store,
    normalized: TableProvider,
    seasons: SeasonRange = REPORT_SEASONS,
    driver_names: Sequence[str] | None = None,
) -> Snapshot:
    """Overwrite the three report datasets and save their parameters for the published views."""
    draft = store.begin()
    datasets = report_datasets(normalized, seasons, driver_names)
    draft.notes[_REPORT_CHOICES] = {"seasons": seasons, "driver_names": driver_names}
    with scratch_scope(store.spark):
        for name, build in datasets.items():
            draft.replace(name, build())
    return draft.commit()


def _initial_table(spark: SparkSession, table: str) -> DataFrame:
    return (
        default_lookups(spark) if table == "feed_lookups" else empty_table(spark, table)
    )


class Warehouse:
    """One store per layer: ``raw``, ``oltp`` (normalized), ``external``, ``olap`` and ``reports``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._name = (
            f"lapledger_{sha256(str(root).rstrip('/').encode()).hexdigest()[:16]}"
        )
        self.external = Store(spark, f"{root}/external")
        self.raw, self.oltp, self.olap, self.reports = (
            Store(spark, f"{root}/{layer}", partial(self._republish, layer))
            for layer in ("raw", "oltp", "olap", "reports")
        )

    def import_tables(self, source: SourceFolder) -> None:
        """Import the declared tables found in a folder, such as manually maintained prices or lookups.

        A table missing from both the folder and the warehouse is created empty, except for the
        lookups, which are seeded with their defaults.
        """
        for layer, store in (
            ("raw", self.raw),
            ("oltp", self.oltp),
            ("external", self.external),
        ):
            snapshot = store.snapshot()
            tables = {
                t: _initial_table(self.spark, t)
                for t in LAYERS[layer]
                if t not in snapshot
            }
            tables |= {
                table: source.checked(table)
                for table in LAYERS[layer]
                if table in source
            }
            store.copy_from(tables, tables, {RAW_TABLE: "season_year"})
        self.refile_results()

    def refile_results(self) -> None:
        """Repartition the results by season if they or the calendar have been replaced."""
        draft = self.oltp.begin()
        if not partitioning_is_current(draft):
            replace_results(draft, draft[RESULTS_TABLE])
            draft.commit()

    def load_raw_table(
        self, only_new: bool = False, run_name: str | None = None
    ) -> Snapshot:
        """Load the warehouse's own raw table into the normalized tables.

        With ``only_new``, the load is incremental and skips extracts that were already processed.
        After manual edits to lookups or parent tables, a full load is needed to pick up skipped rows.
        An interrupted run resumes under its ``run_name`` only if the raw layer hasn't changed since.
        """
        raw_snapshot = self.raw.snapshot()
        draft = self.oltp.begin(
            run_name and f"{run_name}_{raw_snapshot.version}_{int(only_new)}"
        )
        last_loaded_version = draft.notes.get(_LOADED_UP_TO, 0) if only_new else 0
        raw = raw_snapshot.with_version(RAW_TABLE).where(
            F.col("version") > last_loaded_version
        )
        write_load(draft, raw, raw_snapshot["feed_lookups"], incremental=only_new)
        draft.notes[_LOADED_UP_TO] = raw_snapshot.version
        return draft.commit()

    def rebuild(
        self,
        seasons: SeasonRange = REPORT_SEASONS,
        driver_names: Sequence[str] | None = None,
        incremental: bool = False,
    ) -> None:
        """Rebuild the star schema and report datasets from one snapshot of the normalized tables.

        If ``incremental``, only the changed seasons of the fact table are rewritten. The star schema
        and the reports are built sequentially so that their broadcasts don't add up in driver memory.
        """
        normalized = self.oltp.snapshot()
        update_star(self.olap, normalized, incremental)
        write_reports(self.reports, normalized, seasons, driver_names)

    def publish(self) -> None:
        """Register the ``PUBLISHED`` objects as global temp views, then ``attach`` this session.

        Every subsequent commit to the warehouse refreshes the views. Publishing reads no rows.
        Other Spark applications see the warehouse as of when they attached or last published.
        """
        for layer in ("raw", "oltp", "olap"):
            self._share(layer)
        self.spark.range(0).createOrReplaceGlobalTempView(self._name)
        self.attach()

    def attach(self) -> None:
        """Create a temp view in this session for each published object that currently exists."""
        if not self._is_shared(self._name):
            self.publish()
            return
        for name in PUBLISHED:
            if self._is_shared(global_view := f"{self._name}_{name}"):
                self.spark.sql(
                    f"CREATE OR REPLACE TEMP VIEW {name} AS TABLE global_temp.{global_view}"
                )

    def _is_shared(self, name: str) -> bool:
        return self.spark.catalog.tableExists(f"global_temp.{name}")

    def _republish(self, layer: str) -> None:
        if self._is_shared(self._name):
            self._share(layer)

    def _share(self, layer: str) -> None:
        for name, df in self._dependents(layer).items():
            df.createOrReplaceGlobalTempView(f"{self._name}_{name}")

    def _dependents(self, layer: str) -> dict[str, DataFrame]:
        """Return the published objects affected by a commit to the given layer's store."""
        if layer == "raw":
            snapshot = self.raw.snapshot()
            if RAW_TABLE not in snapshot:
                return {}
            return {
                RAW_TABLE: snapshot[RAW_TABLE],
                STAGING_VIEW: stage_session_results(snapshot[RAW_TABLE]),
            }
        if layer == "olap":
            star = self.olap.snapshot()
            return {
                model: read_model(star, model) for model in STAR_TABLES if model in star
            }
        normalized = self.oltp.snapshot()
        params = self.reports.snapshot().notes.get(_REPORT_CHOICES, {})
        datasets = report_datasets(normalized, **params, as_view=True)
        objects = {name: build() for name, build in datasets.items()}
        if layer == "oltp":
            objects |= {table: normalized[table] for table in NORMALIZED_TABLES}
            objects |= {
                name: view(normalized) for name, view in views.ANALYTIC_VIEWS.items()
            }
        return objects

    def refresh(
        self,
        raw: DataFrame,
        lookups: DataFrame,
        seasons: SeasonRange = REPORT_SEASONS,
        driver_names: Sequence[str] | None = None,
    ) -> None:
        """Stage and load raw rows, rebuild the star schema and reports, and publish every model."""
        load(self.oltp, raw, lookups)
        self.rebuild(seasons, driver_names)
        publish(stage_session_results(raw), STAGING_VIEW)
        self.publish()
