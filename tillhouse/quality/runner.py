"""Run data quality checks.

Each model is scanned at most twice, regardless of how many checks it has: once for row-level checks and once
for checks that need value counts. Values are aggregated before the join to a parent table, so a hot foreign key
is reduced to a single row and cannot skew the join.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.registry import Models
from tillhouse.operators.frames import create_literal_df, union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.quality.checks import ACCEPTED_VALUES, RELATIONSHIPS, UNIQUE, Check
from tillhouse.quality.outcomes import CHECK_SCHEMA, CheckOutcome, describe_check
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize
from tillhouse.storage.table import COMPRESSION

# SQL expression per check type for the number of failures a candidate value contributes, given its row count.
_FAILURES_PER_VALUE = {
    UNIQUE: "int(count > 1)",
    ACCEPTED_VALUES: "1",
    RELATIONSHIPS: "count",
}


def run_checks(models: Models, checks: Sequence[Check]) -> list[CheckOutcome]:
    """Run the checks and return one outcome per check. Scans run concurrently."""
    table_names = {name for check in checks for name in check.tables}
    models.share_order_lines(table_names)
    tables = {name: models[name] for name in table_names}

    def count_failures(scan: list[Check]) -> dict[Check, int]:
        count_fn = _count_failing_rows if scan[0].condition else _count_failing_values
        return dict(zip(scan, count_fn(tables, scan).collect()[0], strict=True))

    failure_counts = {}
    for scan_counts in run_concurrently(
        models.spark, count_failures, _group_checks_by_scan(checks)
    ):
        failure_counts |= scan_counts
    return [CheckOutcome(check, failure_counts[check]) for check in checks]


def get_failing_rows(models: Models, check: Check) -> DataFrame:
    """Return the model rows that fail the check, with all their columns."""
    df = models[check.model]
    if check.condition:
        return df.filter(~F.expr(check.condition))
    non_null = df.filter(F.isnotnull(check.column))
    if check.check_type == ACCEPTED_VALUES:
        return non_null.filter(~F.col(check.column).isin(*check.values))
    if check.check_type == UNIQUE:
        duplicate_keys = non_null.groupBy(check.column).count().filter("count > 1")
        return non_null.join(
            prepare_for_skew_join(duplicate_keys), check.column, "left_semi"
        ).select(*df.columns)
    parent_keys = models[check.parent].select(
        F.col(check.parent_column).alias(check.column)
    )
    return non_null.join(
        prepare_for_skew_join(parent_keys), check.column, "left_anti"
    ).select(*df.columns)


def with_failed_checks(
    models: Models, df: DataFrame, checks: Sequence[Check]
) -> DataFrame:
    """Add a ``failed_checks`` array of ``type:column`` labels to each row. Parent tables are read from ``models``.

    The input is materialized once, so the result is cheap to reuse. It is joined only to the failing values, which
    are materialized first: as long as they are few, Spark broadcasts them and avoids shuffling the input.
    """
    if checks:
        df = materialize(df, compression=COMPRESSION)
    joined, failure_labels = df, []
    for index, check in enumerate(checks):
        value = F.col(check.column)
        match_col = f"_match_{index}"
        if check.condition:
            is_failing = ~F.expr(check.condition)
        elif check.check_type == ACCEPTED_VALUES:
            is_failing = ~value.isin(*check.values)
        else:
            failing_values = materialize(
                _get_failing_values(models, df, check).toDF(match_col)
            )
            joined = joined.join(failing_values, value == F.col(match_col), "left")
            is_failing = F.isnotnull(match_col)
        failure_labels.append(F.when(is_failing, f"{check.check_type}:{check.column}"))
    failed_checks = F.array_compact(F.array(*failure_labels).cast("array<string>"))
    return joined.select(*df.columns, failed_checks.alias("failed_checks"))


def get_failing_rows_as_json(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Union the checks' failing rows, each as check metadata plus a JSON ``record`` with timestamps in UTC."""

    def build_check_struct(check: Check) -> Column:
        return F.struct(*map(F.lit, describe_check(check))).cast(
            f"struct<{CHECK_SCHEMA}>"
        )

    def serialize_failures(df: DataFrame, *check_structs: Column) -> DataFrame:
        record = F.to_json(
            F.struct(*df.columns), {"timeZone": "UTC", "ignoreNullFields": "false"}
        )
        return df.select(
            F.inline(F.array_compact(F.array(*check_structs))), record.alias("record")
        )

    failure_dfs = [
        create_literal_df(models.spark, [], f"{CHECK_SCHEMA}, record string")
    ]
    for scan in _group_checks_by_scan(checks):
        if scan[0].condition:
            check_structs = (
                F.when(~F.expr(check.condition), build_check_struct(check))
                for check in scan
            )
            failure_dfs.append(
                serialize_failures(models[scan[0].model], *check_structs)
            )
        else:
            failure_dfs += [
                serialize_failures(
                    get_failing_rows(models, check), build_check_struct(check)
                )
                for check in scan
            ]
    return union_all(failure_dfs)


def _get_failing_values(models: Models, df: DataFrame, check: Check) -> DataFrame:
    """Return the distinct values that are duplicated in a unique column or missing from the parent table."""
    value_counts = df.filter(F.isnotnull(check.column)).groupBy(check.column).count()
    if check.check_type == UNIQUE:
        return value_counts.filter("count > 1").select(check.column)
    parent_keys = models[check.parent].select(
        F.col(check.parent_column).alias(check.column)
    )
    # Use a left join: Spark would push an anti join below the aggregation, where a hot key still has many rows.
    joined = value_counts.join(
        parent_keys.distinct().withColumn("_known", F.lit(True)), check.column, "left"
    )
    return joined.filter("_known IS NULL").select(check.column)


def _group_checks_by_scan(checks: Sequence[Check]) -> list[list[Check]]:
    """Group the checks that can share a single scan of a model."""
    scans = {}
    for check in checks:
        scans.setdefault((check.model, bool(check.condition)), []).append(check)
    return list(scans.values())


def _count_failing_rows(
    tables: Mapping[str, DataFrame], scan: list[Check]
) -> DataFrame:
    return tables[scan[0].model].selectExpr(
        *(f"count_if(NOT ({check.condition}))" for check in scan)
    )


def _count_failing_values(
    tables: Mapping[str, DataFrame], scan: list[Check]
) -> DataFrame:
    """Count failures per check by unpivoting the checked columns into (check index, value) rows."""

    def tag_value(index: int, value: Column) -> list[Column]:
        return [F.lit(index).alias("number"), value.cast("string").alias("value")]

    def get_candidate_value(check: Check) -> Column:
        value = F.col(check.column)
        return (
            F.when(~value.isin(*check.values), value)
            if check.check_type == ACCEPTED_VALUES
            else value
        )

    indexed_checks = list(enumerate(scan))
    unpivoted = F.inline(
        F.array(
            *(
                F.struct(*tag_value(i, get_candidate_value(check)))
                for i, check in indexed_checks
            )
        )
    )
    value_counts = (
        tables[scan[0].model]
        .select(unpivoted)
        .filter("value IS NOT NULL")
        .groupBy("number", "value")
        .count()
    )
    parent_keys = [
        tables[c.parent].select(*tag_value(i, F.col(c.parent_column)))
        for i, c in indexed_checks
        if c.parent
    ]
    if parent_keys:
        value_counts = value_counts.join(
            union_all(parent_keys), ["number", "value"], "left_anti"
        )
    sum_exprs = (
        f"sum({_FAILURES_PER_VALUE[check.check_type]}) FILTER (WHERE number = {i})"
        for i, check in indexed_checks
    )
    return value_counts.selectExpr(
        *(f"zeroifnull({sum_expr})" for sum_expr in sum_exprs)
    )
