"""As-of join: match each request to the latest event with the same keys at or before its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.general import all_not_null
from tillroll.operators.joins import Lookup
from tillroll.operators.ordering import top_per_group
from tillroll.workspace import checkpoint

# One day per bit of a bigint bitmask.
PERIOD_DAYS = 64


def as_of_join(
    requests: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
) -> DataFrame:
    """Add a struct ``output_col`` with the timestamp and value columns of each request's latest event, or null.

    Timestamp ties go to the event that sorts first by its value columns. Null keys and timestamps never match.

    To avoid joining each request to all earlier events, both inputs are unioned and sorted within each key and day.
    This spreads a hot key across daily partitions, and only the last event of each day is forward-filled to later days.
    """
    value_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    timeline = (
        events.filter(all_not_null(*keys, time_col))
        .select(*keys, time_col, F.struct(time_col, *value_cols).alias("_event"))
        .unionByName(
            requests.filter(all_not_null(*keys, time_col))
            .select(*keys, time_col)
            .distinct(),
            allowMissingColumns=True,
        )
        .withColumn("_day", F.col(time_col).cast("date"))
    )

    day_window = Window.partitionBy(*keys, "_day").orderBy(
        time_col, F.desc_nulls_last("_event")
    )
    filled = timeline.select(
        *keys,
        "_day",
        time_col,
        F.col("_event").isNull().alias("_requested"),
        F.lead(time_col).over(day_window).isNull().alias("_closes_day"),
        F.last("_event", ignorenulls=True)
        .over(day_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("_same_day"),
    )
    filled = checkpoint(filled.filter("_requested OR _closes_day"))

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_events = filled.filter("_closes_day").select(
        *keys,
        "_day",
        F.last("_same_day", ignorenulls=True).over(prior_days_window).alias("_earlier"),
    )
    matches = (
        filled.filter("_requested")
        .join(prior_events, [*keys, "_day"])
        .select(*keys, time_col, F.coalesce("_same_day", "_earlier").alias(output_col))
    )
    return Lookup.of(matches, *keys, time_col).join(requests)


def prefilter_events(
    requests: DataFrame, events: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Prune events that ``as_of_join`` cannot match. When events far outnumber requests, most are never shuffled.

    A bitmask per key and period records which days have requests. Only the last event is kept between two request
    days, and one event per timestamp is kept on request days.
    """
    day = F.unix_date(F.col(time_col).cast("date"))
    period = F.floor(day / PERIOD_DAYS)
    bit_index = F.pmod(day, F.lit(PERIOD_DAYS))
    day_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    )
    request_masks = (
        requests.filter(all_not_null(*keys, time_col))
        .groupBy(*keys, period.alias("_period"))
        .agg(day_mask.alias("_days"))
    )

    remaining_mask = F.call_function("shiftrightunsigned", F.col("_days"), bit_index)
    events_with_masks = Lookup.of(request_masks, *keys, "_period").join(
        events.withColumn("_period", period)
    )
    dedup_keys = [
        *keys,
        "_period",
        F.bit_count(remaining_mask),
        F.when(remaining_mask.bitwiseAND(1) == 1, F.col(time_col)),
    ]
    value_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    return top_per_group(
        events_with_masks, dedup_keys, [F.desc(time_col), *value_cols], 1, rank="_rank"
    ).select(*events.columns)
