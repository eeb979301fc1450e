"""Row-level diffs between two warehouse builds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.models.dimensions import METADATA_COLUMNS
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import run_concurrently
from tillhouse.storage.scratch import materialize

# Key column used to match each table's rows across builds. It is not necessarily unique.
MODEL_KEYS = {
    "dim_date": "date_key",
    "dim_product": "product_key",
    "dim_customer": "user_id",
    "dim_store": "store_id",
    "dim_location": "location_key",
    "dim_currency_rate": "currency_code",
    "fact_sales_order": "sales_order_item_key",
    "mart_sales": "sales_order_item_key",
}

_SIDE_COLUMNS = ("_old", "_new")
# Each bitmap of hashed keys is capped at 32 MB. More keys cause more false positives, but never false negatives.
_BITS_PER_KEY = 32
_MAX_FILTER_BITS = 2**28


def diff_builds(old: Warehouse, new: Warehouse) -> DataFrame:
    """Run :func:`diff_tables` on every stored ``model``, ignoring metadata columns used only by later loads."""

    def diff_model(model: str) -> DataFrame:
        dfs = (warehouse[model].drop(*METADATA_COLUMNS) for warehouse in (old, new))
        return diff_tables(*dfs, MODEL_KEYS[model]).select(
            F.lit(model).alias("model"), "*"
        )

    return union_all(run_concurrently(new.spark, diff_model, MODEL_KEYS))


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return the ``change`` and old and new row counts for each ``key_value`` whose rows differ, counting duplicates.

    For keys on both sides, ``changed_columns`` lists the columns whose distinct values differ. Comparison is exact:
    null equals null, NaN equals NaN, and a column missing from one side is treated as null. Keys need not be
    unique.

    To avoid shuffling full rows, two 64-bit checksums over all columns detect the changed keys, and per-column
    checksums identify the candidate columns. Values are then shuffled only for those keys and columns.
    """
    combined_df = union_all(
        [old_df.withColumn("_old", F.lit(1)), new_df.withColumn("_new", F.lit(1))]
    )
    columns = [name for name in combined_df.columns if name not in _SIDE_COLUMNS]
    checksum_diffs = [
        _checksum_diff(combined_df, columns, seed).alias(f"_gap_{seed}")
        for seed in (1, 2)
    ]
    # Wrap the key in a struct to make joins null-safe.
    join_key = F.struct(key).alias("_key")
    agg_df = combined_df.groupBy(key).agg(*_row_counts_per_side(), *checksum_diffs)
    keys_df = materialize(
        agg_df.filter("_old != _new OR _gap_1 != 0 OR _gap_2 != 0").select(
            join_key, *_SIDE_COLUMNS
        )
    )

    changes_df = keys_df.limit(0).select(
        "_key", F.array().cast("array<string>").alias("changed_columns")
    )
    if not (common_df := keys_df.filter("_old > 0 AND _new > 0")).isEmpty():
        cells_df = _select_cells_to_compare(
            combined_df.select("*", join_key), keys_df, key, columns
        )
        single_df = common_df.filter("_old + _new = 2")
        multi_df = materialize(common_df.filter("_old + _new > 2"))
        changes_df = _diff_single_row_keys(cells_df, single_df, columns).unionByName(
            _diff_multi_row_keys(cells_df, multi_df, columns)
        )
    return keys_df.join(prepare_for_skew_join(changes_df), "_key", "left").selectExpr(
        f"string(_key.{key}) AS key_value",
        "CASE WHEN _old = 0 THEN 'added' WHEN _new = 0 THEN 'removed' ELSE 'changed' END AS change",
        "_old AS old_rows",
        "_new AS new_rows",
        "coalesce(changed_columns, array()) AS changed_columns",
    )


def _row_counts_per_side() -> list[Column]:
    return [F.zeroifnull(F.sum(side)).alias(side) for side in _SIDE_COLUMNS]


def _checksum_diff(df: DataFrame, columns: list[str], seed: int = 1) -> Column:
    """Sum the old row hashes minus the new ones, giving zero if both sides hold the same multiset of values."""
    # Spark's hash skips nulls, so include explicit null flags. For nested types, the JSON captures null positions.
    nested_cols = {name for name, data_type in df.dtypes if "<" in data_type}
    values_sql = ", ".join(
        f"{name}, to_json({name})" if name in nested_cols else name for name in columns
    )
    null_flags_sql = ", ".join(f"{name} IS NULL" for name in columns)
    hash_sql = (
        f"cast(xxhash64({seed}, {null_flags_sql}, {values_sql}) AS decimal(20, 0))"
    )
    return F.expr(f"sum(if(_old = 1, {hash_sql}, -{hash_sql}))")


def _select_cells_to_compare(
    df: DataFrame, keys_df: DataFrame, key: str, columns: list[str]
) -> DataFrame:
    """Select the rows of changed keys, plus a few false positives, nulling out columns unchanged in all of them."""
    flagged_df = _flag_candidate_rows(
        df, keys_df, _changed="_old > 0 AND _new > 0", _uneven="_old != _new"
    ).filter("_changed")
    # A key whose row count changed would alter every column's checksum, so exclude its rows and keep them intact.
    diffs = (
        flagged_df.filter("NOT _uneven")
        .agg(*(_checksum_diff(df, [key, name]) for name in columns))
        .first()
    )
    masked_cols = {
        name: F.when(F.col("_uneven"), F.col(name))
        for name, diff in zip(columns, diffs, strict=True)
        if not diff
    }
    return flagged_df.withColumns(masked_cols).select("_key", *_SIDE_COLUMNS, *columns)


def _flag_candidate_rows(
    df: DataFrame, keys_df: DataFrame, **conditions: str
) -> DataFrame:
    """Flag rows whose key meets a condition in ``keys_df``, without shuffling ``df``. False positives are possible."""
    slot_sql = f"pmod(xxhash64(_key), {min(_BITS_PER_KEY * keys_df.count(), _MAX_FILTER_BITS)}) + 1"
    position_cols = {
        "_page": F.expr(f"bitmap_bucket_number({slot_sql})"),
        "_bit": F.expr(f"bitmap_bit_position({slot_sql})"),
    }
    bitmaps = (
        F.expr(f"bitmap_construct_agg(_bit) FILTER (WHERE {cond}) AS {name}")
        for name, cond in conditions.items()
    )
    bitmaps_df = materialize(
        keys_df.withColumns(position_cols)
        .repartition("_page")
        .groupBy("_page")
        .agg(*bitmaps)
    )
    bit_test_template = "getbit(int(conv(hex(substr({}, int(_bit DIV 8) + 1, 1)), 16, 10)), int(_bit % 8)) = 1"
    flags = {name: F.expr(bit_test_template.format(name)) for name in conditions}
    return (
        df.withColumns(position_cols)
        .join(F.broadcast(bitmaps_df), "_page")
        .withColumns(flags)
    )


def _diff_single_row_keys(
    cells_df: DataFrame, keys_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute ``changed_columns`` for keys with exactly one row on each side."""
    pairs_df = keys_df.select("_key")
    for side in _SIDE_COLUMNS:
        pairs_df = pairs_df.join(
            cells_df.filter(f"{side} = 1").select(
                "_key", F.struct(*columns).alias(side)
            ),
            "_key",
        )
    changed_names = (
        F.when(F.expr(f"NOT (_old.{name} <=> _new.{name})"), name)
        for name in sorted(columns)
    )
    return pairs_df.select(
        "_key", F.array_compact(F.array(*changed_names)).alias("changed_columns")
    )


def _diff_multi_row_keys(
    cells_df: DataFrame, keys_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Compute ``changed_columns`` for keys with any number of rows, using one grouping set per column."""
    column_name = F.coalesce(
        *(F.when(F.grouping(name) == 0, name) for name in columns)
    ).alias("_column")
    return (
        cells_df.join(keys_df, "_key", "left_semi")
        .groupingSets([["_key", name] for name in columns], "_key", *columns)
        .agg(column_name, *_row_counts_per_side())
        .filter("_old = 0 OR _new = 0")
        .groupBy("_key")
        .agg(F.sort_array(F.collect_set("_column")).alias("changed_columns"))
    )
