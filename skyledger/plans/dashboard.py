"""Compute all dashboard cards and materialize them for serving."""

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import cards, days
from skyledger.sources import outputs, storage

MAX_CONCURRENT_CARDS = 6


def _write_cards(
    spark: SparkSession, card_dfs: dict[str, DataFrame], target: str
) -> None:
    @inheritable_thread_target(spark)
    def write_card(name: str) -> None:
        outputs.overwrite_parquet(card_dfs[name], storage.join(target, f"card={name}"))

    with ThreadPoolExecutor(MAX_CONCURRENT_CARDS) as executor:
        list(executor.map(write_card, card_dfs))


def refresh_dashboard(
    spark: SparkSession, daily: DataFrame, target: str, today: datetime.date
) -> DataFrame:
    """Write each card as Parquet under card=<name>, and return its row and station counts.

    All cards derive from `daily`, whose file listing is fixed at read time, so they see a
    consistent snapshot of the table. The recent-day cards share a single scan, as do the two
    yearly cards.
    """
    yearly_means = storage.checkpoint(cards.yearly_means(daily))
    with storage.staged(
        spark, days.filter_since(daily, cards.past_month_start(today))
    ) as recent:
        card_dfs = {
            name: build_card(
                yearly_means if name.startswith("yearly_") else daily, today
            )
            for name, build_card in cards.HISTORY_CARDS.items()
        }
        card_dfs |= {
            name: build_card(recent, today)
            for name, build_card in cards.RECENT_CARDS.items()
        }
        _write_cards(spark, card_dfs, target)

    written = spark.read.schema("station string, card string").parquet(target)
    counts = written.groupBy("card").agg(
        F.count("*").alias("n_rows"), F.count_distinct("station").alias("n_stations")
    )
    card_names = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(card_dfs))).alias("card")
    )
    return card_names.join(counts, "card", "left").fillna(0)
