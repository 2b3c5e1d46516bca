"""Season-long transfer planning for a team of drivers and constructors.

The game is played by calendar month. An asset scores its mean points per race in that month and
is traded at its price on the month's first day. Sale proceeds are added to the bank balance, so the
budget changes with the prices of the team's holdings. Decisions use only earlier months' results.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lapledger.functions.numbers import (
    unscaled_to_decimal,
    coalesce_zero,
    rounded_ratio,
    to_hundredths,
)
from lapledger.operators.asof import as_of_join
from lapledger.operators.keyed import union_all
from lapledger.operators.knapsack import best_two_subsets, prune_dominated_items
from lapledger.plans.results import race_results
from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import pickle_module_by_value
from lapledger.runtime.sizing import bounded_tasks
from lapledger.sources.tables import TableProvider

pickle_module_by_value(__name__)

# Expected points are an asset's mean score over this many previous months in which it raced.
FORM_MONTHS = 3

_ASSET_KEY = ["asset_kind", "asset_id"]
_AMOUNT_COLUMNS = ["price", "expected_points", "actual_points"]
_ASSET_KINDS = ["driver", "constructor"]
_MONTH_KEY = ["season_year", "month_start"]
# Months, kinds and prices compress well, so market data is much larger in a sort than on disk.
_MARKET_FAN_OUT = 4


@dataclass(frozen=True)
class GameRules:
    """The size of a team, its starting budget, and the transfers allowed each month."""

    drivers: int = 5
    constructors: int = 2
    budget: Decimal = Decimal("100.00")
    transfers: int = 2


def build_monthly_market(tables: TableProvider) -> DataFrame:
    """Return each asset's price, expected points and actual points for each month it races."""

    def with_asset_key(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumnRenamed(f"{kind}_id", "asset_id").withColumn(
            "asset_kind", F.lit(kind)
        )

    dated_results = race_results(tables).where(F.col("start_date").isNotNull())
    results = dated_results.withColumn("month_start", F.trunc("start_date", "month"))
    race_count = F.count_distinct("session_id")
    points_per_race = rounded_ratio(
        F.sum("points_scored"), race_count, DecimalType(15, 2)
    )
    scores = union_all(
        with_asset_key(results, kind)
        .groupBy(*_MONTH_KEY, *_ASSET_KEY)
        .agg(points_per_race.alias("actual_points"))
        .join(with_asset_key(tables[f"{kind}s"], kind), "asset_id", "left_semi")
        for kind in _ASSET_KINDS
    )
    price_changes = union_all(
        with_asset_key(tables[f"{kind}_price_changes"], kind) for kind in _ASSET_KINDS
    ).dropna()
    month_start = F.col("month_start").cast("timestamp_ntz")
    with bounded_tasks(scores):
        priced = as_of_join(
            materialize(scores),
            price_changes,
            _ASSET_KEY,
            month_start,
            "effective_from",
            "quote",
        )
    assets = priced.select(*scores.columns, "quote.price")
    lookback_window = (
        Window.partitionBy(*_ASSET_KEY)
        .orderBy(*_MONTH_KEY)
        .rowsBetween(-FORM_MONTHS, -1)
    )
    expected_points = coalesce_zero(F.avg("actual_points").over(lookback_window)).cast(
        "decimal(15,2)"
    )
    return assets.withColumn("expected_points", expected_points)


def season_transfer_plan(
    market: DataFrame, rules: GameRules = GameRules()
) -> DataFrame:
    """Return one row per season, month and asset that is ``bought``, ``kept`` or ``sold``.

    The initial team maximizes expected points and is bought in the first month in which a full
    team fits the budget. Each later month greedily applies the best affordable swaps, for all
    seasons at once. An asset dominated on price and expected points by more assets than a team
    can hold is never bought, so it is pruned before candidates are joined to the holdings.
    """
    with bounded_tasks(market, _MARKET_FAN_OUT):
        market = materialize(
            market.withColumns({c: to_hundredths(F.col(c)) for c in _AMOUNT_COLUMNS})
        )
    pruned_market = prune_dominated_items(
        market.where(F.col("price") > 0),
        key=[*_MONTH_KEY, "asset_kind"],
        item="asset_id",
        value="expected_points",
        cost="price",
        size=max(rules.drivers, rules.constructors) + 1,
    )
    with bounded_tasks(market, _MARKET_FAN_OUT):
        candidates = materialize(
            pruned_market.select(
                *_MONTH_KEY, "asset_kind", _holding_struct().alias("offer")
            )
        )
        season_candidates = candidates.select("season_year", "offer.*")
        candidate_market = materialize(
            market.join(season_candidates, ["season_year", *_ASSET_KEY], "left_semi")
        )
        next_month = F.lead("month_start").over(
            Window.partitionBy("season_year").orderBy("month_start")
        )
        months = materialize(
            market.select(*_MONTH_KEY).distinct().withColumn("next_month", next_month)
        )

    holdings = materialize(_select_initial_teams(candidates, rules))
    start_snapshots = [holdings.limit(0)]
    end_snapshots = [holdings]
    while not (
        holdings := materialize(
            _roll_holdings_forward(holdings, months, candidate_market)
        )
    ).isEmpty():
        start_snapshots.append(holdings)
        for _ in range(rules.transfers):
            holdings = materialize(_apply_best_swap(holdings, candidates))
        end_snapshots.append(holdings)
    plan = _classify_transfers(union_all(start_snapshots), union_all(end_snapshots))
    return plan.withColumns(
        {
            c: unscaled_to_decimal(F.col(c), DecimalType(15, 2))
            for c in (*_AMOUNT_COLUMNS, "bank")
        }
    )


def _holding_struct() -> Column:
    return F.struct(*_ASSET_KEY, *_AMOUNT_COLUMNS)


def _select_initial_teams(candidates: DataFrame, rules: GameRules) -> DataFrame:
    """Return each season's initial holdings: one row per ``asset``, with the month and ``bank``."""
    budget = int(rules.budget * 100)
    sizes = (rules.drivers, rules.constructors)

    @F.pandas_udf("array<array<int>>")
    def solve_knapsack(values: pd.Series, costs: pd.Series) -> pd.Series:
        return pd.Series(
            [best_two_subsets(*pools, sizes, budget) for pools in zip(values, costs)]
        )

    def collect_pool(kind: str) -> Column:
        return F.sort_array(
            F.collect_list(F.when(F.col("asset_kind") == kind, F.col("offer")))
        )

    def extract_field(field: str) -> Column:
        return F.transform("pools", lambda pool: pool[field])

    def select_by_index(pool: Column, indices: Column) -> Column:
        return F.transform(indices, lambda index: pool[index])

    pools = candidates.groupBy(*_MONTH_KEY).agg(
        F.array(*map(collect_pool, _ASSET_KINDS)).alias("pools")
    )
    solutions = pools.withColumn(
        "picks",
        solve_knapsack(extract_field("expected_points"), extract_field("price")),
    )
    feasible_teams = materialize(solutions).where(F.col("picks").isNotNull())
    initial_teams = feasible_teams.groupBy("season_year").agg(
        F.min("month_start").alias("month_start"),
        F.min_by(
            F.flatten(F.zip_with("pools", "picks", select_by_index)), "month_start"
        ).alias("team"),
    )
    balance = F.aggregate(
        "team.price", F.lit(budget).cast("bigint"), lambda acc, price: acc - price
    )
    return initial_teams.select(
        *_MONTH_KEY, balance.alias("bank"), F.explode("team").alias("asset")
    )


def _roll_holdings_forward(
    holdings: DataFrame, months: DataFrame, market: DataFrame
) -> DataFrame:
    """Advance the holdings to the next month and reprice them, forward-filling missing prices."""
    next_holdings = holdings.join(months.dropna(), _MONTH_KEY).withColumn(
        "month_start", F.col("next_month")
    )
    next_holdings = next_holdings.select(
        *_MONTH_KEY, "bank", "asset", "asset.asset_kind", "asset.asset_id"
    )
    price = F.when(F.col("price") > 0, F.col("price")).otherwise(F.col("asset.price"))
    repriced = next_holdings.join(
        market, [*_MONTH_KEY, *_ASSET_KEY], "left"
    ).withColumn("price", price)
    return repriced.fillna(0, _AMOUNT_COLUMNS).select(
        *_MONTH_KEY, "bank", _holding_struct().alias("asset")
    )


def _apply_best_swap(holdings: DataFrame, candidates: DataFrame) -> DataFrame:
    """Apply the affordable swap that most increases each team's expected points, if there is one."""
    gain = F.col("offer.expected_points") - F.col("asset.expected_points")
    new_balance = F.col("bank") + F.col("asset.price") - F.col("offer.price")
    team_window = Window.partitionBy(*_MONTH_KEY)
    is_valid_swap = (
        (gain > 0) & (new_balance >= 0) & ~F.array_contains("team", F.col("offer"))
    )
    swap = F.when(
        is_valid_swap,
        F.struct(gain.alias("gain"), new_balance.alias("bank"), "asset", "offer"),
    )
    swaps = (
        holdings.select(
            "*",
            "asset.asset_kind",
            F.collect_list("asset").over(team_window).alias("team"),
        )
        .join(candidates, [*_MONTH_KEY, "asset_kind"], "left")
        .groupBy(*holdings.columns)
        .agg(F.max(swap).alias("swap"))
        .withColumn("best", F.max("swap").over(team_window))
    )
    asset = F.when(
        F.col("best.asset") == F.col("asset"), F.col("best.offer")
    ).otherwise(F.col("asset"))
    return swaps.select(
        *_MONTH_KEY, F.coalesce("best.bank", "bank").alias("bank"), asset.alias("asset")
    )


def _classify_transfers(
    start_holdings: DataFrame, end_holdings: DataFrame
) -> DataFrame:
    """Label assets as bought, kept or sold by comparing each month's start and end holdings."""
    combined = start_holdings.withColumn("at_end", F.lit(False)).unionByName(
        end_holdings.withColumn("at_end", F.lit(True))
    )
    action = (
        F.when(F.bool_and("at_end"), "bought")
        .when(F.bool_or("at_end"), "kept")
        .otherwise("sold")
    )
    actions = (
        combined.groupBy(*_MONTH_KEY, "asset")
        .agg(action.alias("move"))
        .select("*", "asset.*")
    )
    balances = end_holdings.select(*_MONTH_KEY, "bank").distinct()
    return actions.join(balances, _MONTH_KEY).select(
        *_MONTH_KEY, *_ASSET_KEY, "move", *_AMOUNT_COLUMNS, "bank"
    )
