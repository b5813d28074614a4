"""Forecast daily opens per collection.

A forecast is the product of the weekday baseline, the recent traffic level and the collection's
share. The first two are pooled across all collections because counts for small collections are
noisy, and both use medians to be robust to outliers such as holidays and bot traffic spikes. All
historical days are used, with weights that decay exponentially with age.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Collection, Mapping
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, explode, get, inline, lit, pmod

from searchtrail.functions.arrays import constant_array
from searchtrail.functions.text import extract_collection
from searchtrail.operators.archive import deduplicate_events
from searchtrail.operators.links import with_open_dates
from searchtrail.storage.scratch import materialize

_DAYS_PER_WEEK = 7
_HALF_LIFE_DAYS = 60
_LEVEL_HALF_LIFE_DAYS = 10


def daily_collection_opens(headers: DataFrame, opens: DataFrame) -> DataFrame:
    """Count opens per collection and day as `actual`, excluding opens with an unknown date."""
    collection = extract_collection(col("doc_id")).alias("collection")
    return (
        deduplicate_events(with_open_dates(opens, headers), "open_date", collection)
        .filter(col("open_date").isNotNull())
        .groupBy("collection", "open_date")
        .agg(count("*").alias("actual"))
    )


def forecast_opens(daily: DataFrame, start_date: dt.date, days: int = 14) -> DataFrame:
    """Return forecasts and actuals for `days` days from `start_date`, fit on earlier days only."""
    daily = materialize(daily, "collection-days")
    # The day before `start_date` has age 0, and age modulo 7 identifies the weekday.
    age = datediff(lit(start_date), "open_date") - 1
    history = daily.filter(age >= 0)
    totals = _fill_missing_days(dict(history.groupBy(age).sum("actual").collect()))
    next_week = _forecast_next_week(totals)

    weights = constant_array(
        _day_weights(totals, next_week), "struct<age:int,weight:double>"
    )
    weights = daily.sparkSession.range(1, numPartitions=1).select(inline(weights))
    weighted = history.withColumn("age", age).join(weights, "age").groupBy("collection")
    shares = weighted.agg(F.sum(col("weight") * col("actual")).alias("share"))
    horizon = lit([start_date + dt.timedelta(offset) for offset in range(days)])
    forecast = col("share") * get(
        constant_array(next_week, "double"), pmod(age, _DAYS_PER_WEEK)
    )
    return (
        shares.withColumn("open_date", explode(horizon))
        .join(daily, ["collection", "open_date"], "left")
        .fillna({"actual": 0})
        .select("collection", "open_date", "actual", forecast.alias("forecast"))
    )


def _fill_missing_days(opens_by_age: dict[int, int]) -> dict[int, int]:
    """Zero-fill missing days in weeks with opens. Empty weeks are treated as gaps in the logs."""
    weeks = {age // _DAYS_PER_WEEK for age in opens_by_age}
    ages = (
        week * _DAYS_PER_WEEK + day
        for week in sorted(weeks)
        for day in range(_DAYS_PER_WEEK)
    )
    max_age = max(opens_by_age, default=0)
    return {age: opens_by_age.get(age, 0) for age in ages if age <= max_age}


def _forecast_next_week(totals: dict[int, int]) -> list[float]:
    """Forecast total opens per weekday (age modulo 7) from daily totals keyed by age."""
    by_weekday = (
        {age: totals[age] for age in totals if age % _DAYS_PER_WEEK == day}
        for day in range(_DAYS_PER_WEEK)
    )
    baselines = [
        _decay_weighted_median(counts or totals, _HALF_LIFE_DAYS)
        for counts in by_weekday
    ]
    ratios = {
        age: totals[age] / baselines[age % _DAYS_PER_WEEK]
        for age in totals
        if baselines[age % _DAYS_PER_WEEK]
    }
    level = _decay_weighted_median(ratios, _LEVEL_HALF_LIFE_DAYS)
    return [level * baseline for baseline in baselines]


def _day_weights(totals: dict[int, int], next_week: list[float]) -> list[dict]:
    """Return per-open weights by age, normalized to sum to 1 over all opens, with spikes capped."""
    daily_cap = 2 * max(*next_week, 1)
    decay = _decay_weights(totals, _HALF_LIFE_DAYS)
    weights = {
        age: decay[age] * daily_cap / max(total, daily_cap)
        for age, total in totals.items()
    }
    total_weight = sum(weights[age] * total for age, total in totals.items())
    return [
        {"age": age, "weight": weight / total_weight} for age, weight in weights.items()
    ]


def _decay_weights(ages: Collection[int], half_life: float) -> dict[int, float]:
    min_age = min(ages, default=0)
    return {age: 0.5 ** ((age - min_age) / half_life) for age in ages}


def _decay_weighted_median(
    values_by_age: Mapping[int, float], half_life: float
) -> float:
    """Return the weighted median, with weights halving every `half_life` days, or 0 if empty."""
    weights = _decay_weights(values_by_age, half_life)
    ages = sorted(values_by_age, key=values_by_age.__getitem__)
    cum_weights = list(accumulate(weights[age] for age in ages))
    return (
        values_by_age[ages[bisect_left(cum_weights, cum_weights[-1] / 2)]]
        if ages
        else 0.0
    )
