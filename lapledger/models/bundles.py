"""Pack whole races into a few compact rows, for iterative models that scan them many times.

A bundle is dictionary-encoded: it lists its ``drivers`` once, and its ``entries`` refer to them by
index (slot). Races are sorted by minimum driver id, so frequent opponents tend to share a bundle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapledger.runtime.scratch import materialize
from lapledger.runtime.session import pickle_module_by_value

pickle_module_by_value(__name__)

# An entry packs a slot with two low flag bits that mark the start of a finish position or a race.
_NEW_PLACE, _NEW_RACE = 1, 2


def bundle_races(entries: DataFrame) -> DataFrame:
    """Pack races into bundles with per-driver ``beat`` and ``lost_to`` counts. Each race must fit in a task."""
    finish_order = F.sort_array(
        F.collect_list(F.struct("finish_position", "driver_id"))
    ).alias("field")
    races = entries.repartition("session_id").groupBy("session_id").agg(finish_order)
    races = races.select("field.driver_id", "field.finish_position")
    races = races.withColumn("least", F.array_min("driver_id")).hint(
        "rebalance", "least"
    )
    drivers_type = races.schema["driver_id"].dataType.simpleString()
    schema = f"drivers {drivers_type}, beat array<bigint>, lost_to array<bigint>, entries binary"
    bundles = races.sortWithinPartitions("least").mapInArrow(_pack_race_batches, schema)
    return materialize(bundles.withColumn("bundle", F.monotonically_increasing_id()))


def explode_bundle_members(bundles: DataFrame) -> DataFrame:
    """Return one row per ``bundle`` and driver, with the driver's ``slot``, ``beat`` and ``lost_to``."""
    members = F.posexplode(F.arrays_zip("drivers", "beat", "lost_to")).alias(
        "slot", "member"
    )
    exploded_df = bundles.select("bundle", members).select("bundle", "slot", "member.*")
    return exploded_df.withColumnRenamed("drivers", "driver_id")


def compute_bundle_contributions(bundles: DataFrame, shares: DataFrame) -> DataFrame:
    """Compute ``received`` per driver and bundle: the sum of each beaten opponent's ``share``, once per win."""
    shares_by_bundle = shares.groupBy("bundle").agg(
        F.collect_list(F.struct("slot", "share")).alias("listed")
    )
    joined_df = bundles.join(shares_by_bundle.hint("merge"), "bundle")
    driver_id_type = bundles.schema["drivers"].dataType.elementType.simpleString()
    return joined_df.select(
        "drivers", "entries", "listed.slot", "listed.share"
    ).mapInArrow(
        _compute_batch_contributions, f"driver_id {driver_id_type}, received double"
    )


def _pack_race_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for races in filter(len, batches):
        encoded_ids = (
            races["driver_id"].flatten().dictionary_encode(null_encoding="encode")
        )
        positions = races["finish_position"].flatten().to_numpy()
        race_sizes = races["driver_id"].value_lengths().to_numpy()
        slots = encoded_ids.indices.to_numpy()
        entries = slots.astype("<u4") << 2
        entries[1:][positions[1:] != positions[:-1]] |= _NEW_PLACE
        entries[np.cumsum(race_sizes) - race_sizes] |= _NEW_PLACE | _NEW_RACE
        (position_start, position_end), (race_start, race_end) = (
            _iter_position_and_race_bounds(entries)
        )
        yield pa.record_batch(
            {
                "drivers": pa.ListArray.from_arrays(
                    [0, len(encoded_ids.dictionary)], encoded_ids.dictionary
                ),
                "beat": [np.bincount(slots, race_end - position_end).astype(np.int64)],
                "lost_to": [
                    np.bincount(slots, position_start - race_start).astype(np.int64)
                ],
                "entries": [zlib.compress(entries.tobytes(), 3)],
            }
        )


def _compute_batch_contributions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for drivers, compressed, share_slots, share_values in (
        row for batch in batches for row in zip(*batch.columns)
    ):
        entries = np.frombuffer(zlib.decompress(compressed.as_buffer()), "<u4")
        slots = entries >> 2
        shares = np.zeros(len(drivers))
        shares[share_slots.values.to_numpy()] = share_values.values.fill_null(
            0
        ).to_numpy()
        (position_start, position_end), (race_start, race_end) = (
            _iter_position_and_race_bounds(entries)
        )
        # Exclude race winners: they contribute nothing, and a huge share would cost the prefix sums precision.
        prefix_sums = np.append(
            0, np.cumsum(shares[slots] * (position_start > race_start))
        )
        contributions = np.bincount(
            slots, prefix_sums[race_end] - prefix_sums[position_end]
        )
        yield pa.record_batch({"driver_id": drivers.values, "received": contributions})


def _iter_position_and_race_bounds(
    entries: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the start and end offsets of each entry's finish position group, then those of its race."""
    for flag in (_NEW_PLACE, _NEW_RACE):
        bounds = np.append(np.flatnonzero(entries & flag), len(entries))
        yield np.repeat(bounds[:-1], np.diff(bounds)), np.repeat(
            bounds[1:], np.diff(bounds)
        )
