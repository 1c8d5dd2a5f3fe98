"""Restaurant entity resolution, nearest-lot matching and lot value history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from platelot.analytics.preparation import has_valid_bbl
from platelot.functions.text import trimmed_lower
from platelot.operators.components import label_components
from platelot.operators.nearest import join_nearest
from platelot.operators.ordered import SlicedRows
from platelot.operators.rows import first_per_key
from platelot.operators.skew import skew_aware_join
from platelot.schemas import DOUBLE, INSPECTION_FEED, LOT_FEED, Feed
from platelot.sources.messages import decode, is_accepted
from platelot.sources.scratch import materialize

MATCH_RADIUS_M = 50.0


def restaurant_identity_groups(inspections: DataFrame) -> DataFrame:
    """Group restaurant ids that belong to the same business, using the lowest as the group id.

    Ids are linked if they share a name and lot, and each connected component is a group. Linking
    each id only to the lowest id with the same name and lot yields the same components as linking
    all pairs.
    """
    match_keys = ["bbl", "name"]
    restaurant_records = materialize(
        inspections.where(col("camis").isNotNull())
        .select("camis", "bbl", trimmed_lower("dba").alias("name"))
        .distinct()
    )
    candidates = restaurant_records.where(has_valid_bbl() & (col("name") != ""))
    match_groups = (
        candidates.groupBy(*match_keys)
        .agg(F.min("camis").alias("first_camis"), count("*").alias("tenants"))
        .where(col("tenants") > 1)
    )
    edges = skew_aware_join(candidates, match_groups, match_keys).select(
        "camis", "first_camis"
    )
    vertices = restaurant_records.select("camis").distinct()
    components = materialize(label_components(vertices, "camis", edges, "business"))
    businesses = components.groupBy("business").agg(
        F.min("camis").alias("group_id"), count("*").alias("group_size")
    )
    return skew_aware_join(components, businesses, ["business"]).drop("business")


def match_nearest_lot(
    inspection_messages: DataFrame,
    lot_messages: DataFrame,
    radius_m: float = MATCH_RADIUS_M,
) -> DataFrame:
    """Return each restaurant's stated lot and the lot nearest to its latest coordinates."""
    restaurants = _filter_geolocated(inspection_messages, INSPECTION_FEED).where(
        col("camis").isNotNull()
    )
    lots = _filter_geolocated(lot_messages, LOT_FEED).where(has_valid_bbl())
    latest_first = [desc("msg_offset")]
    points = first_per_key(restaurants, ["camis"], latest_first).select(
        "camis", col("bbl").alias("stated_bbl"), "latitude", "longitude"
    )
    matched = join_nearest(
        points, first_per_key(lots, ["bbl"], latest_first), "bbl", radius_m
    )
    return matched.select(
        "camis", "stated_bbl", col("nearest").alias("nearest_bbl"), "distance_m"
    )


def _filter_geolocated(messages: DataFrame, feed: Feed) -> DataFrame:
    """Return accepted messages with valid coordinates. The feeds use 0 for a missing coordinate."""
    bounds = {"latitude": 90, "longitude": 180}
    geolocated = decode(messages, feed, dict.fromkeys(bounds, DOUBLE)).where(
        is_accepted()
    )
    for name, bound in bounds.items():
        geolocated = geolocated.where((col(name) != 0) & (F.abs(name) <= bound))
    return geolocated


def build_lot_value_history(lot_rows: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of assessed values from lot rows with ``msg_offset``.

    Each row covers a period in which a lot's value is unchanged. ``to_offset`` is the start of the
    next version, or null for the current one.
    """
    keys = ["bbl"]
    value = col("assesstot")
    offset = col("msg_offset")
    # Materialize first: the sort reads its input twice, and decoding messages is expensive.
    assessments = materialize(
        lot_rows.where(has_valid_bbl()).select(*keys, offset, value)
    )
    is_new_version = col("before").isNull() | ~value.eqNullSafe(col("before.assesstot"))
    versions = materialize(
        SlicedRows.sort(assessments, *keys, offset)
        .previous(keys, "before", ["assesstot"])
        .running_sums(keys, version_no=is_new_version.cast("int"))
        .rows()
        .groupBy(*keys, col("version_no").cast("int").alias("version_no"))
        .agg(
            F.max(value).alias("assesstot"),
            F.min(offset).alias("from_offset"),
            count("*").alias("num_messages"),
        )
    )
    end_offsets = versions.select(
        *keys,
        (col("version_no") - 1).alias("version_no"),
        col("from_offset").alias("to_offset")
    )
    return versions.join(end_offsets, [*keys, "version_no"], "left").select(
        *keys, "version_no", "assesstot", "from_offset", "to_offset", "num_messages"
    )
