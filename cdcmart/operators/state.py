"""Current state per key: change versions, latest change per key and the conditional upsert.

State rows carry the entity columns plus ``updated_at``, ``ingested_at``, ``is_deleted`` and
``_version``. The version orders changes however late or often they arrive:
(tier, top-level ts_ms, source lsn, offset), nulls lowest, where tier 0 marks snapshot rows,
which are older than every logged change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcmart.functions.columns import epoch_ms_to_second
from cdcmart.specs import SNAPSHOT_MS, TableSpec

STATE_EXTRA = ["updated_at", "ingested_at", "is_deleted", "_version"]

GUARDS = ("version", "seconds")


def state_columns(spec: TableSpec) -> list[str]:
    return spec.columns + STATE_EXTRA


def _version(tier: Column, ts_ms: Column, lsn: Column, offset: Column, guard: str) -> Column:
    if guard == "version":
        return F.struct(tier.alias("tier"), ts_ms.alias("ts_ms"), lsn.alias("lsn"), offset.alias("offset"))
    if guard == "seconds":
        # Whole seconds only, as a plain change-time comparison would see them.
        return F.struct(tier.alias("tier"), F.floor(ts_ms / F.lit(1000)).cast("long").alias("ts_s"))
    raise ValueError(f"guard must be one of {GUARDS}, not {guard!r}")


def key_present(spec: TableSpec) -> Column:
    cond = F.lit(True)
    for k in spec.keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def changes_from_bronze(bronze: DataFrame, spec: TableSpec, guard: str = "version") -> DataFrame:
    """Bronze rows to state changes; rows without a complete key (tombstones, corrupt) drop."""
    ts_ms = F.col("_connector_ts_ms").try_cast("long")
    return bronze.filter(key_present(spec)).select(
        *spec.columns,
        epoch_ms_to_second(ts_ms).alias("updated_at"),
        F.col("_ingested_at").alias("ingested_at"),
        F.col("_op").eqNullSafe("d").alias("is_deleted"),
        _version(F.lit(1), ts_ms, F.col("_source_lsn"), F.col("_offset"), guard).alias("_version"),
    )


def changes_from_parsed(parsed: DataFrame, spec: TableSpec, guard: str = "version",
                        ingested_at: Column | None = None) -> DataFrame:
    """Parsed change records (see ``parsed_changes``) to state changes."""
    return parsed.filter(key_present(spec)).select(
        *spec.columns,
        epoch_ms_to_second(F.col("ts_ms")).alias("updated_at"),
        (ingested_at if ingested_at is not None else F.col("timestamp")).alias("ingested_at"),
        F.col("op").eqNullSafe("d").alias("is_deleted"),
        _version(F.lit(1), F.col("ts_ms"), F.col("lsn"), F.col("offset"), guard).alias("_version"),
    )


def seed_changes(snapshot: DataFrame, spec: TableSpec, snapshot_ms: int = SNAPSHOT_MS,
                 loaded_at: Column | None = None, guard: str = "version") -> DataFrame:
    """Snapshot rows as inserts at the snapshot time, older than any logged change."""
    ms = F.lit(snapshot_ms).cast("long")
    return snapshot.filter(key_present(spec)).select(
        *spec.columns,
        epoch_ms_to_second(ms).alias("updated_at"),
        (loaded_at if loaded_at is not None else F.current_timestamp()).alias("ingested_at"),
        F.lit(False).alias("is_deleted"),
        _version(F.lit(0), ms, F.lit(None).cast("long"), F.lit(None).cast("long"), guard).alias("_version"),
    )


def latest_per_key(changes: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """The newest change per key, by version, then ingest time, then content.

    A max over a struct is an ordinary aggregate: each task keeps one row per key before
    the shuffle, so a key with millions of changes costs no more shuffle than one with two.
    Where ``_in_main`` marks rows that are in place already, they win against equal versions.
    """
    keys = list(keys)
    first = [c for c in ("_version", "_in_main", "ingested_at") if c in changes.columns]
    packed = F.struct(*first, *[c for c in changes.columns if c not in (*keys, *first)])
    winners = changes.groupBy(*keys).agg(F.max(packed).alias("_w"))
    return winners.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in changes.columns if c not in keys]) \
        .select(changes.columns)


def upsert(target: DataFrame, changes: DataFrame, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Next state: for each key the newer of the current row and the batch's newest change.

    A change replaces the current row only when its version is strictly greater, so
    replayed and late changes never overwrite newer ones; unmatched keys are inserted and
    untouched rows pass through. Deletes are ordinary rows with ``is_deleted`` set.
    """
    keys = list(keys)
    latest = latest_per_key(changes, keys)
    columns = target.columns
    joined = target.alias("t").join(latest.alias("c"), keys, "full_outer")
    take_change = F.col("t._version").isNull() | (
        F.col("c._version").isNotNull() & (F.col("c._version") > F.col("t._version"))
    )
    return joined.select(
        *keys,
        *[F.when(take_change, F.col(f"c.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
          for c in columns if c not in keys],
    ).select(columns)


def current_state(changes: DataFrame, spec: TableSpec, include_deleted: bool = False) -> DataFrame:
    """Entity rows of the newest change per key; deleted keys dropped unless asked for."""
    state = latest_per_key(changes, spec.keys)
    if not include_deleted:
        state = state.filter(~F.col("is_deleted"))
    return state
