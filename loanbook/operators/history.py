"""Month-over-month history of accounts across runs.

A run is a delivery; a portfolio date is the month an account row describes. Late
rows carry the previous month's date in a later run, and a restatement run
re-delivers a month. The snapshot of an account at a portfolio date is its row
from the latest run carrying that date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def snapshots(df: DataFrame, account: str = "AccountID", date: str = "DateOfPortfolio",
              run: str = "RunTimestamp") -> DataFrame:
    """One row per (account, portfolio date): the row of the latest run with that date.

    ``max_by`` over a struct aggregates map-side, so no account's history is
    gathered in one place before it is reduced.
    """
    others = [c for c in df.columns if c not in (account, date)]
    latest = F.max_by(F.struct(*[F.col(c) for c in others]), F.col(run)).alias("__row")
    return df.groupBy(account, date).agg(latest).select(account, date, *[F.col(f"__row.{c}").alias(c) for c in others])


def next_dates(snap: DataFrame, date: str = "DateOfPortfolio") -> DataFrame:
    """(date_from, date_to): each distinct portfolio date and the smallest later one.

    There is one row per distinct month, so this table stays tiny whatever the data
    volume; the single-partition window over it is cheap.
    """
    dates = snap.select(F.col(date).alias("date_from")).distinct()
    w = Window.orderBy("date_from")
    return dates.withColumn("date_to", F.lead("date_from").over(w)).where(F.col("date_to").isNotNull())


def monthly_pairs(snap: DataFrame, cols: Sequence[str], account: str = "AccountID",
                  date: str = "DateOfPortfolio") -> DataFrame:
    """Accounts with snapshots at both a portfolio date and the next one.

    Returns account, date_from, date_to and ``<col>_from`` / ``<col>_to`` for each
    requested column. The month table is broadcast: one row per distinct month.
    """
    months = F.broadcast(next_dates(snap, date))
    a = snap.select(account, F.col(date).alias("date_from"), *[F.col(c).alias(f"{c}_from") for c in cols])
    a = a.join(months, "date_from")
    b = snap.select(account, F.col(date).alias("date_to"), *[F.col(c).alias(f"{c}_to") for c in cols])
    return a.join(b, [account, "date_to"])
