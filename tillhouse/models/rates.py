"""Exchange rates from the rate feed, as opposed to the manually maintained rate sheet."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.joins import prepare_for_skew_join
from tillhouse.operators.picks import last_per_key

_RATE_COLUMNS = ("exchange_rate_to_usd", "effective_date")


def _filter_valid_rates(rate_history: DataFrame) -> DataFrame:
    return rate_history.filter(
        "currency_code IS NOT NULL AND effective_date IS NOT NULL AND exchange_rate_to_usd > 0"
    )


def get_latest_rates(rate_sheet: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Return the latest feed rate and date per currency (``newest``) and any sheet entry it overrides (``replaced``)."""
    latest_rates = last_per_key(
        _filter_valid_rates(rate_history),
        ["currency_code"],
        ["effective_date", "rate_id"],
    )
    replaced_rates = rate_sheet.select(
        "currency_code", F.struct(*_RATE_COLUMNS).alias("replaced")
    )
    return latest_rates.select(
        "currency_code", F.struct(*_RATE_COLUMNS).alias("newest")
    ).join(replaced_rates, "currency_code", "left")


def apply_reloaded_rates(rate_sheet: DataFrame, reloaded_rates: DataFrame) -> DataFrame:
    """Upsert the output of :func:`get_latest_rates` into the rate sheet. New currencies have a null name.

    Sheet entries that were edited, added or deleted since the reload take precedence over the reloaded rates.
    """
    should_apply = F.isnotnull("newest") & F.col("replaced").eqNullSafe(F.col("entry"))
    return (
        rate_sheet.withColumn("entry", F.struct(*_RATE_COLUMNS))
        .join(reloaded_rates, "currency_code", "full")
        .withColumn(
            "entry", F.when(should_apply, F.col("newest")).otherwise(F.col("entry"))
        )
        .filter(F.isnotnull("entry"))
        .select("currency_code", "currency_name", "entry.*")
    )


def with_dated_rate(df: DataFrame, rate_history: DataFrame) -> DataFrame:
    """Add ``dated_rate``: the feed rate for the row's currency as of its order date, or null if there is none yet.

    The feed is exploded to one row per currency and day so that the lookup is an equi-join. Sales after a
    currency's last rate change use the date of that change as their join key.
    """
    rate_changes = last_per_key(
        _filter_valid_rates(rate_history),
        ["currency_code", "effective_date"],
        ["rate_id"],
    )
    next_change_date = F.lead("effective_date").over(
        Window.partitionBy("currency_code").orderBy("effective_date")
    )
    daily_rates = rate_changes.withColumn(
        "last_day", F.coalesce(F.date_sub(next_change_date, 1), "effective_date")
    ).select(
        "currency_code",
        F.explode(
            F.sequence(F.unix_date("effective_date"), F.unix_date("last_day"))
        ).alias("rate_day"),
        F.col("exchange_rate_to_usd").alias("dated_rate"),
    )
    last_changes = prepare_for_skew_join(
        rate_changes.groupBy("currency_code").agg(
            F.max("effective_date").alias("last_change")
        )
    )
    rate_day = F.when(
        F.isnotnull("order_date"), F.unix_date(F.least("order_date", "last_change"))
    )
    return (
        df.join(last_changes, "currency_code", "left")
        .withColumn("rate_day", rate_day)
        .join(daily_rates, ["currency_code", "rate_day"], "left")
        .select(*df.columns, "dated_rate")
    )
