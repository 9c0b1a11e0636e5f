"""Change tracking for hosts and listings across snapshots.

Both jobs first deduplicate their input to one row per key and snapshot, so window partition size
is bounded by the number of snapshots, regardless of how many listings a host has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
)

from lodgewind.operators.ranking import get_latest_records
from lodgewind.schemas import HOST_ATTRIBUTES, NEIGHBOURHOOD
from lodgewind.warehouse.staging import deduplicate_listings

TRACKED_ATTRIBUTES = (
    "host_id",
    "name",
    NEIGHBOURHOOD,
    "property_type",
    "room_type",
    "accommodates",
    "beds",
    "price",
    "minimum_nights",
    "instant_bookable",
)


def host_history(staged_df: DataFrame) -> DataFrame:
    """Build the SCD Type 2 host dimension, with a new version whenever a host's attributes change.

    `valid_from` is inclusive. `valid_to` is exclusive, and null for the current version.
    A host's absence from a snapshot does not close its current version.
    """
    with_host_df = staged_df.filter("host_id IS NOT NULL")
    snapshots_df = get_latest_records(
        with_host_df, ["host_id", "snapshot_date"], ["last_scraped", "record_id"]
    )
    window = Window.partitionBy("host_id").orderBy("snapshot_date")
    state = struct(*HOST_ATTRIBUTES)
    changes_df = snapshots_df.withColumn(
        "same", state.eqNullSafe(lag(state).over(window))
    ).filter("!same")
    return changes_df.select(
        "host_id",
        row_number().over(window).alias("version"),
        col("snapshot_date").alias("valid_from"),
        lead("snapshot_date").over(window).alias("valid_to"),
        *HOST_ATTRIBUTES,
    )


def detect_listing_changes(
    raw_df: DataFrame, attributes: Sequence[str] = TRACKED_ATTRIBUTES
) -> DataFrame:
    """Return one row per attribute that changed since the listing's previous snapshot.

    Raw values are compared, so changes to or from unparseable text are also detected.
    """
    deduplicated_df = deduplicate_listings(raw_df)
    window = Window.partitionBy("id").orderBy("snapshot_date")
    values = array(*[col(name).cast("string") for name in attributes])
    lagged_df = deduplicated_df.withColumn("new_value", values).select(
        col("id").alias("listing_id"),
        "snapshot_date",
        lag("snapshot_date").over(window).alias("previous_snapshot"),
        lit(list(attributes)).alias("attribute"),
        lag("new_value").over(window).alias("old_value"),
        "new_value",
    )
    key_columns = ["listing_id", "snapshot_date"]
    exploded_attributes = inline(arrays_zip("attribute", "old_value", "new_value"))
    return (
        lagged_df.filter("old_value != new_value")
        .select(*key_columns, "previous_snapshot", exploded_attributes)
        .filter("old_value IS DISTINCT FROM new_value")
        .select(
            *key_columns, "attribute", "previous_snapshot", "old_value", "new_value"
        )
    )
