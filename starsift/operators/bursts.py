"""Sessionize each product's messages into bursts without a window function over individual messages."""

import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starsift.schemas import PRODUCTS


def find_bursts(messages: DataFrame, gap: datetime.timedelta) -> DataFrame:
    """Return one row per run of a product's messages at most ``gap`` apart. The input must be deduplicated.

    Messages in the same time slot of length ``gap`` always belong to the same burst. Only the slots are sorted,
    and their number is bounded by the time range, so even a high-volume product is spread across tasks.
    """
    product_key = PRODUCTS.names
    slot_key = [*PRODUCTS.names, "slot"]
    gap_micros = gap // datetime.timedelta(microseconds=1)
    slotted = messages.selectExpr(
        "*",
        f"unix_micros(published_at) - pmod(unix_micros(published_at), {gap_micros}) AS slot",
    )
    first_at = F.min("published_at").alias("first_at")
    last_at = F.max("published_at").alias("last_at")
    slot_window = Window.partitionBy(*product_key).orderBy("slot")
    is_same_burst = (
        F.unix_micros("first_at") - F.lag(F.unix_micros("last_at")).over(slot_window)
        <= gap_micros
    )
    slots = (
        slotted.groupBy(*slot_key)
        .agg(first_at, last_at)
        .withColumn("opens", F.when(is_same_burst, 0).otherwise(1))
        .select(*slot_key, F.sum("opens").over(slot_window).alias("burst"))
    )
    return (
        slotted.join(slots, slot_key)
        .groupBy(*product_key, "burst")
        .agg(
            first_at,
            last_at,
            F.count("*").alias("messages"),
            F.count_distinct("id").alias("distinct_reviews"),
        )
        .drop("burst")
    )
