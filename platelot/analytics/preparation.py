"""Clean the landed tables and join inspections to their lots."""

from collections.abc import Sequence
from datetime import date
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    current_date,
    desc_nulls_last,
    lit,
    month,
    when,
    xxhash64,
    year,
)

from platelot.functions.categories import critical_indicator, score_category
from platelot.functions.dates import building_age
from platelot.functions.text import trimmed_lower, trim_and_upper
from platelot.operators.ordered import with_row_number
from platelot.operators.rows import (
    DIGEST,
    ascending_nulls_last,
    first_per_key,
    deduplicate_by_digest,
    row_digest,
)
from platelot.operators.skew import skew_aware_join, deduplicate_rows
from platelot.schemas import ANALYSIS_SCHEMA, INSPECTION_SCHEMA
from platelot.sources.scratch import materialize, release

# Start of the analysis period. Filtering on the date, not its year, enables Parquet pushdown.
ANALYSIS_START_DATE = date(2015, 1, 1)
MIN_YEAR_BUILT = 1801

VISIT = ["camis", "inspection_date"]
# An inspection row with a null in any of these columns cannot be analysed.
REQUIRED_COLUMNS = ["camis", "dba", "inspection_date", "score"]

_REPARTITION_KEYS = [*VISIT, "property_value"]


class Grain(StrEnum):
    """Row granularity of the analysis table, which determines what its reports count."""

    VIOLATION = "violation"
    VISIT = "visit"


def is_complete() -> Column:
    """Check that all required inspection columns are non-null. Empty strings are allowed."""
    condition = lit(True)
    for name in REQUIRED_COLUMNS:
        condition &= col(name).isNotNull()
    return condition


def in_period(start_date: date = ANALYSIS_START_DATE) -> Column:
    """Check that an inspection falls within the analysis period."""
    return col("inspection_date") >= start_date


def has_valid_bbl() -> Column:
    """Check that ``bbl`` is a plausible (positive) lot number."""
    return col("bbl") > 0


def inspection_cleaning_exprs() -> dict[str, Column]:
    """Return the cleaning expressions for inspections, keyed by column name."""
    return {
        "cuisine_description": trimmed_lower("cuisine_description"),
        "critical_flag": critical_indicator(col("critical_flag")),
        "score": when(col("score") >= 0, col("score")),
        "grade": trim_and_upper("grade"),
        "violation_description": trimmed_lower("violation_description"),
        "inspection_type": trimmed_lower("inspection_type"),
    }


def lot_cleaning_exprs(as_of_year: int | None = None) -> dict[str, Column]:
    """Return the cleaning expressions for lots, keyed by column name."""
    max_year = year(current_date()) if as_of_year is None else as_of_year
    year_built = col("yearbuilt")
    return {
        "address": trimmed_lower("address"),
        "borough": trimmed_lower("borough"),
        "assesstot": when(col("assesstot") > 0, col("assesstot")),
        "yearbuilt": when(year_built.between(MIN_YEAR_BUILT, max_year), year_built),
    }


def clean_inspections(inspections: DataFrame) -> DataFrame:
    """Drop incomplete rows, normalise text, null out negative scores and recode the critical flag.

    This is stateless, so it also works on streams. Deduplicate beforehand: rows that differ only in
    violation code or whitespace become identical here but must still be counted separately.
    """
    return (
        inspections.where(is_complete())
        .withColumns(inspection_cleaning_exprs())
        .withColumnRenamed("critical_flag", "is_critical")
        .drop("violation_code")
    )


def clean_lots(lots: DataFrame, as_of_year: int | None = None) -> DataFrame:
    """Drop lots with an invalid ``bbl``, normalise text, and null out invalid values and years.

    ``as_of_year`` is the latest valid construction year and defaults to the current year.
    """
    return lots.where(has_valid_bbl()).withColumns(lot_cleaning_exprs(as_of_year))


def rank_visit_rows(inspections: DataFrame) -> DataFrame:
    """Deduplicate and clean rows, then add a ``record_rank`` per visit, latest grade date first."""
    cleaned = clean_inspections(deduplicate_rows(inspections))
    latest_first = [desc_nulls_last("grade_date")]
    complete_rows = inspections.where(is_complete())
    return with_row_number(
        cleaned, VISIT, latest_first, "record_rank", row_keys=complete_rows
    )


def clean_visits(inspections: DataFrame) -> DataFrame:
    """Return the cleaned row with the latest grade date per visit. Duplicates have no effect.

    Ties prefer critical rows, so tie-breaking never hides a critical violation. The remaining
    columns break any further ties to keep the result deterministic.
    """
    cleaned = clean_inspections(inspections)
    priority_cols = ["grade_date", "is_critical"]
    tiebreakers = [
        name for name in cleaned.columns if name not in VISIT + priority_cols
    ]
    return first_per_key(
        cleaned,
        VISIT,
        [*map(desc_nulls_last, priority_cols), *ascending_nulls_last(*tiebreakers)],
    )


def scored_visits(
    inspections: DataFrame, start_date: date = ANALYSIS_START_DATE
) -> DataFrame:
    """Return the cleaned visits in the analysis period that have a valid score."""
    return clean_visits(inspections.where(in_period(start_date))).where(
        col("score").isNotNull()
    )


def clean_at_grain(
    inspections: DataFrame, grain: Grain, deduplicated: bool = False
) -> DataFrame:
    """Clean landed inspections at the given grain.

    Set ``deduplicated`` to skip a shuffle if the input has no duplicates.
    """
    if Grain(grain) is Grain.VISIT:
        return clean_visits(inspections)
    if deduplicated:
        return clean_inspections(inspections)
    # Clustering identical descriptions improves compression in storage and in later shuffles.
    description_hash = xxhash64("violation_description")
    return clean_inspections(deduplicate_rows(inspections)).sortWithinPartitions(
        description_hash
    )


def join_buildings(
    cleaned_inspections: DataFrame,
    cleaned_lots: DataFrame,
    start_date: date = ANALYSIS_START_DATE,
    lot_numbers: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Join cleaned inspections and lots into the analysis table, appending the ``keep`` columns.

    An inspection appears once per matching lot row, or once with null lot columns if unmatched.
    Borough and zip code come from the inspection. ``lot_numbers`` is a cheap-to-scan DataFrame used
    to detect skewed join keys.
    """
    recent = cleaned_inspections.where(in_period(start_date))
    buildings = _select_building_columns(cleaned_lots)
    joined = skew_aware_join(
        recent, buildings, ["bbl"], "left", lot_numbers, _REPARTITION_KEYS
    )
    return _select_analysis_columns(joined, keep)


def build_analysis_from_landed(
    inspections: DataFrame,
    cleaned_lots: DataFrame,
    start_date: date = ANALYSIS_START_DATE,
    keep: Sequence[str] = (),
    how: str = "left",
) -> DataFrame:
    """Deduplicate, clean and join landed rows as in ``join_buildings``, shuffling them only once.

    ``keep`` may include the landed row's ``DIGEST``. If ``how`` is ``inner``, only inspections
    on the given lots are analysed.
    """
    valid_rows = inspections.where(is_complete() & in_period(start_date))
    joined = skew_aware_join(
        valid_rows,
        _select_building_columns(cleaned_lots),
        ["bbl"],
        how,
        deal_by=_REPARTITION_KEYS,
        distinct_left=True,
    )
    return _select_analysis_columns(
        clean_inspections(joined.withColumn(DIGEST, row_digest(valid_rows))), keep
    )


def _select_building_columns(cleaned_lots: DataFrame) -> DataFrame:
    return cleaned_lots.select(
        "bbl",
        col("assesstot").alias("property_value"),
        col("yearbuilt").alias("year_built"),
        "retailarea",
        "policeprct",
    )


def _select_analysis_columns(joined: DataFrame, keep: Sequence[str]) -> DataFrame:
    inspection_date = col("inspection_date")
    return (
        joined.withColumnsRenamed({"dba": "restaurant_name", "boro": "borough"})
        .withColumns(
            {
                "inspection_year": year(inspection_date).cast("long"),
                "inspection_month": month(inspection_date).cast("long"),
                "score_category": score_category(col("score")),
                "building_age_at_inspection": building_age(
                    col("year_built"), inspection_date
                ),
            }
        )
        .select(*ANALYSIS_SCHEMA.names, *keep)
    )


def get_referenced_lots(lots: DataFrame, inspection_batch: DataFrame) -> DataFrame:
    """Materialize the lots referenced by a batch of inspections as a scratch table.

    Unreferenced lots are never shuffled, provided the batch's lot numbers fit in a broadcast.
    """
    bbls = materialize(inspection_batch.select("bbl").distinct())
    matched = materialize(
        skew_aware_join(lots, bbls, ["bbl"], "left_semi").select(*lots.columns)
    )
    release(bbls)
    return matched


def analysis_data(
    inspections: DataFrame,
    lots: DataFrame,
    grain: Grain = Grain.VIOLATION,
    as_of_year: int | None = None,
    start_date: date = ANALYSIS_START_DATE,
    whole_rows: bool = False,
) -> DataFrame:
    """Build the analysis table used by all reports directly from the landed tables.

    Rows are deduplicated by digest, so a report shuffles only the columns it reads. Set
    ``whole_rows`` if nearly all columns will be read: it gives the same result and saves a shuffle.
    """
    valid_rows = inspections.where(is_complete() & in_period(start_date))
    if Grain(grain) is Grain.VISIT:
        cleaned = clean_visits(valid_rows)
    elif whole_rows:
        cleaned_lots = materialize(clean_lots(deduplicate_rows(lots), as_of_year))
        return build_analysis_from_landed(inspections, cleaned_lots, start_date)
    else:
        cleaned = clean_inspections(deduplicate_by_digest(valid_rows))
    return join_buildings(
        cleaned, clean_lots(lots.distinct(), as_of_year), start_date, inspections
    )


def assessed_inspections(
    inspections: DataFrame, lots: DataFrame, lot_numbers: DataFrame | None = None
) -> DataFrame:
    """Inner join raw inspection rows to every matching lot row that has an assessed value."""
    assessed_lots = lots.where(col("assesstot").isNotNull())
    feature_cols = [
        c for c in lots.columns if c not in ("address", "zipcode", "borough", "bbl")
    ]
    buildings = assessed_lots.select(
        "bbl", "borough", col("zipcode").alias("lot_zipcode"), *feature_cols
    )
    joined = skew_aware_join(
        inspections, buildings, ["bbl"], "inner", lot_numbers, VISIT
    )
    return joined.select(*INSPECTION_SCHEMA.names, *buildings.columns[1:])


def restaurant_lots(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """Return the latest inspection row on an assessed lot per restaurant name, joined to that lot.

    A chain collapses to one row. Only one row per lot and one inspection per name and lot can be
    selected, so both sides are deduplicated before the join. Duplicate input rows have no effect.
    """
    latest_first = [
        desc_nulls_last("inspection_date"),
        *ascending_nulls_last(*INSPECTION_SCHEMA.names),
    ]
    latest_inspections = first_per_key(inspections, ["bbl", "dba"], latest_first)
    assessed_lots = lots.where(col("assesstot").isNotNull())
    unique_lots = first_per_key(
        assessed_lots, ["bbl"], ascending_nulls_last(*lots.columns)
    )
    joined = assessed_inspections(
        latest_inspections, unique_lots, lot_numbers=inspections
    )
    return first_per_key(joined, ["dba"], latest_first)
