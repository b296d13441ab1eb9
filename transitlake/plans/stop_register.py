"""A persistent stop register that preserves history across full reloads of the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    lit,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)

from transitlake.functions.text import trimmed
from transitlake.operators.ranking import nulls_last
from transitlake.storage.scratch import save
from transitlake.storage.warehouse import TableChange, Warehouse

REGISTER = "silver.stop_register"

_ATTRIBUTE_COLUMNS = ("stop_name", "stop_lat", "stop_lon")
_EDITION = "edition"


def init_register(warehouse: Warehouse, raw_stops: DataFrame) -> None:
    """Overwrite the register with the given stops and an empty history."""
    stops = _deduplicate_stops(raw_stops).select(
        "stop_id",
        "details.*",
        lit("inserted").alias("status"),
        lit(None).cast("string").alias("previous_name"),
        array().cast("array<string>").alias("former_names"),
    )
    warehouse.publish([TableChange(REGISTER, stops)])


def merge_edition(warehouse: Warehouse, raw_stops: DataFrame) -> bool:
    """Merge the stops of a new feed edition into the register.

    An edition is identified by a fingerprint of its stops. Re-merging the latest edition would
    overwrite statuses with `unchanged`, so it is a no-op that returns False.
    """
    fingerprint = F.sum(xxhash64("stop_id", to_json("details")).cast("decimal(38,0)"))
    incoming = save(
        _deduplicate_stops(raw_stops), fingerprint=fingerprint.cast("string")
    )
    edition = "{count}:{fingerprint}".format(**incoming.metrics)
    try:
        if warehouse.describe(REGISTER).marks.get(_EDITION) == edition:
            return False
        merged = _merge(warehouse.table(REGISTER), incoming.rows)
        warehouse.publish([TableChange(REGISTER, merged)], marks={_EDITION: edition})
        return True
    finally:
        incoming.discard()


def _deduplicate_stops(raw_stops: DataFrame) -> DataFrame:
    """Return the minimum `details` struct per `stop_id`, compared as strings with nulls last."""
    stops = raw_stops.filter(col("stop_id").isNotNull()).select(
        "stop_id", *(trimmed(name).alias(name) for name in _ATTRIBUTE_COLUMNS)
    )
    sort_key = struct(*nulls_last(*_ATTRIBUTE_COLUMNS))
    return stops.groupBy("stop_id").agg(
        min_by(struct(*_ATTRIBUTE_COLUMNS), sort_key).alias("details")
    )


def _merge(register: DataFrame, incoming: DataFrame) -> DataFrame:
    existing = register.select(
        "stop_id", struct(*_ATTRIBUTE_COLUMNS).alias("old"), "former_names"
    )
    old, new = col("old"), col("details")
    status = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "retired")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    is_renamed = new.isNotNull() & ~old["stop_name"].eqNullSafe(new["stop_name"])
    previous_name = when(is_renamed, old["stop_name"])
    former_names = array_union(
        coalesce("former_names", array()), array_compact(array(previous_name))
    )
    return existing.join(incoming, "stop_id", "full").select(
        "stop_id",
        *(coalesce(new, old)[name].alias(name) for name in _ATTRIBUTE_COLUMNS),
        status.alias("status"),
        previous_name.alias("previous_name"),
        former_names.alias("former_names"),
    )
