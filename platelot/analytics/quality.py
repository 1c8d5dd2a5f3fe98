"""Data quality checks on the ingested tables: profiling, cleaning losses and join coverage."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    when,
)

from platelot.analytics.preparation import (
    VISIT,
    clean_lots,
    inspection_cleaning_exprs,
    lot_cleaning_exprs,
    has_valid_bbl,
    in_period,
    is_complete,
)
from platelot.analytics.reports import GRADES
from platelot.functions.categories import UNKNOWN_SCORE
from platelot.functions.measures import restaurant_count
from platelot.operators.rows import deduplicate_by_digest, row_digest, union_all
from platelot.operators.skew import skew_aware_join
from platelot.schemas import DOUBLE, TEXT, build_schema
from platelot.sources.scratch import create_local_df

HEAVY_HITTER_MIN_SHARE = 0.01


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``num_rows`` for each of the given tables."""
    return union_all(
        df.agg(lit(name).alias("table_name"), count("*").alias("num_rows"))
        for name, df in tables.items()
    )


def table_summary(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """Count rows in the deduplicated, joined, cleaned and analysis tables without building them.

    All counts but one are derived from each side's row count per lot.
    """
    per_lot = _count_inspections_per_lot(inspections).join(
        lots.distinct().groupBy("bbl").agg(count("*").alias("lot_rows")), "bbl", "full"
    )
    cleaned_lot_rows = when(has_valid_bbl(), col("lot_rows"))
    table_counts = per_lot.agg(
        F.sum("rows").alias("inspections"),
        F.sum("lot_rows").alias("tax_lots"),
        F.sum("complete_rows").alias("clean_inspections"),
        F.sum(cleaned_lot_rows).alias("clean_lots"),
        F.sum(col("inspection_rows") * coalesce(cleaned_lot_rows, lit(1))).alias(
            "analysis_data"
        ),
    )
    names = inspections.select("dba", "bbl")
    assessed_lots = lots.where(col("assesstot").isNotNull()).select("bbl")
    matched = skew_aware_join(
        names.distinct(), assessed_lots, ["bbl"], "left_semi", left_keys=names
    )
    return (
        table_counts.fillna(0)
        .unpivot([], table_counts.columns, "table_name", "num_rows")
        .unionByName(row_counts({"restaurant_lots": matched.select("dba").distinct()}))
    )


def _count_inspections_per_lot(inspections: DataFrame) -> DataFrame:
    return (
        deduplicate_by_digest(inspections)
        .groupBy("bbl")
        .agg(
            count("*").alias("rows"),
            count_if(is_complete()).alias("complete_rows"),
            count_if(is_complete() & in_period()).alias("inspection_rows"),
        )
    )


def join_success(joined: DataFrame, value_column: str = "assesstot") -> DataFrame:
    """Count a joined table's rows that have an assessed value, along with its total rows."""
    return joined.agg(
        count(value_column).alias("assessed_rows"), count("*").alias("num_rows")
    )


def join_coverage(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """Count distinct inspection rows by borough and outcome of the join to assessed lots."""
    known_lots = lots.groupBy("bbl").agg((count("assesstot") > 0).alias("assessed"))
    deduplicated = deduplicate_by_digest(inspections)
    outcome = (
        when(col("bbl").isNull(), "no_bbl")
        .when(col("assessed").isNull(), "no_lot")
        .when(col("assessed"), "joined")
        .otherwise("no_value")
    )
    return (
        skew_aware_join(
            deduplicated, known_lots, ["bbl"], "left", inspections, deal_by=VISIT
        )
        .groupBy("boro", outcome.alias("outcome"))
        .agg(count("*").alias("num_rows"), restaurant_count().alias("num_restaurants"))
        .withColumn("row_share", _share_within("boro"))
    )


def _share_within(partition_key: str) -> Column:
    return col("num_rows") / F.sum("num_rows").over(Window.partitionBy(partition_key))


def conflicting_lots(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """Find lots with conflicting rows and count the analysis rows each adds by join fan-out."""
    conflicts = (
        clean_lots(lots.distinct())
        .groupBy("bbl")
        .agg(
            count("*").alias("num_versions"),
            F.min("assesstot").alias("min_value"),
            F.max("assesstot").alias("max_value"),
        )
        .where(col("num_versions") > 1)
    )
    inspection_counts = _count_inspections_per_lot(
        inspections.where(is_complete() & in_period())
    )
    return (
        conflicts.join(
            inspection_counts.select("bbl", "inspection_rows"), "bbl", "left"
        )
        .fillna(0, "inspection_rows")
        .withColumn("extra_rows", col("inspection_rows") * (col("num_versions") - 1))
    )


def cleaning_funnel(
    inspections: DataFrame, lots: DataFrame, as_of_year: int | None = None
) -> DataFrame:
    """Count ingested rows by the first cleaning rule, if any, that drops them or nulls a value."""
    inspection_rules = {
        "no_camis": col("camis").isNull(),
        "no_dba": col("dba").isNull(),
        "no_date": col("inspection_date").isNull(),
        "no_score": col("score").isNull(),
        "before_2015": ~in_period(),
        "kept_blanked": _is_nullified("score", inspection_cleaning_exprs()),
    }
    lot_exprs = lot_cleaning_exprs(as_of_year)
    lot_rules = {
        "no_bbl": col("bbl").isNull(),
        "bad_bbl": ~has_valid_bbl(),
        "kept_blanked": _is_nullified("assesstot", lot_exprs)
        | _is_nullified("yearbuilt", lot_exprs),
    }
    inspection_funnel = _count_by_rule("inspections", inspections, inspection_rules)
    return inspection_funnel.unionByName(_count_by_rule("tax_lots", lots, lot_rules))


def _is_nullified(name: str, cleaning_exprs: Mapping[str, Column]) -> Column:
    return col(name).isNotNull() & cleaning_exprs[name].isNull()


def _count_by_rule(
    table_name: str, rows: DataFrame, rules: Mapping[str, Column]
) -> DataFrame:
    outcome = coalesce(
        *(when(condition, name) for name, condition in rules.items()), lit("kept")
    )
    digest_counts = rows.groupBy(row_digest(rows), outcome.alias("outcome")).count()
    counts = digest_counts.agg(
        coalesce(F.sum(col("count") - 1), lit(0)).alias("repeated"),
        *(count_if(col("outcome") == name).alias(name) for name in [*rules, "kept"]),
    )
    labeled_counts = counts.withColumn("table_name", lit(table_name))
    return labeled_counts.unpivot("table_name", counts.columns, "outcome", "num_rows")


def column_profile(rows: DataFrame) -> DataFrame:
    """Profile the null count, cardinality and skew of every column in a single table scan."""
    value, frequency = col("value"), col("count")
    string_columns = [field.name for field in rows.schema if field.dataType == TEXT]
    profile = (
        _unpivot_columns(rows, rows.columns)
        .groupBy("column_name", "value")
        .count()
        .groupBy("column_name")
        .agg(
            F.sum(frequency).alias("num_rows"),
            F.sum(when(value.isNull(), frequency)).alias("num_nulls"),
            count(value).alias("num_distinct"),
            F.max(when(value.isNotNull(), frequency)).alias("top_count"),
            F.max(when(col("column_name").isin(string_columns), length(value))).alias(
                "max_length"
            ),
        )
    )
    columns_df = create_local_df(
        rows.sparkSession, zip(rows.columns), build_schema(column_name=TEXT)
    )
    count_columns = ["num_rows", "num_nulls", "num_distinct", "top_count"]
    return columns_df.join(profile, "column_name", "left").fillna(0, count_columns)


def _unpivot_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns into ``column_name`` and ``value``, casting values to string."""

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0: they are equal but cast to different strings.
        value = col(name) + 0.0 if rows.schema[name].dataType == DOUBLE else col(name)
        return value.cast("string").alias(name)

    return rows.select(*map(cast_to_string, columns)).unpivot(
        [], list(columns), "column_name", "value"
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str], min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Find and count each column's values that occur in at least ``min_share`` of the rows.

    A Misra-Gries sketch yields at most ``2 / min_share`` candidates per column, with no false
    negatives. A second scan counts only those, so the long tail of rare values is never shuffled.
    """
    sketches = rows.freqItems(list(columns), support=min_share / 2).toDF(*columns)
    candidates = (
        sketches.select(*(col(name).cast("array<string>") for name in columns))
        .unpivot([], list(columns), "column_name", "values")
        .select("column_name", explode("values").alias("value"))
        .withColumn("key_value", col("value"))
    )
    counts = (
        _unpivot_columns(rows, columns)
        .join(broadcast(candidates), ["column_name", "value"], "left")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("num_rows"))
    )
    return (
        counts.withColumn("share", _share_within("column_name"))
        .where(col("key_value").isNotNull() & (col("share") >= min_share))
        .select("column_name", "key_value", col("num_rows").alias("approx_rows"))
    )


def grade_by_score_category(analysis: DataFrame) -> DataFrame:
    """Cross-tabulate recorded grades against score categories and flag whether they agree."""
    category = col("score_category")
    grade = col("grade")
    is_comparable = grade.isin(*GRADES) & (category != UNKNOWN_SCORE)
    return (
        analysis.groupBy(category, grade)
        .agg(count("*").alias("num_rows"), restaurant_count().alias("num_restaurants"))
        .withColumn("category_share", _share_within("score_category"))
        .withColumn("agrees", when(is_comparable, category.startswith(grade)))
    )
