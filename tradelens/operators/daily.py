"""Daily history: parsing, cleaning and per-file or per-symbol series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAILY_PRICES = ["open", "high", "low", "close"]
DATE_PATTERN = "dd.MM.yyyy"


def parse_day(text: Column) -> Column:
    """dd.MM.yyyy text to a date; null for any other form, such as ISO-8601."""
    return F.try_to_date(text, DATE_PATTERN)


def clean_rows(quotes: DataFrame) -> DataFrame:
    """Rows with a dd.MM.yyyy date and all four prices, with ``trade_date`` as a date."""
    ok = F.lit(True)
    for c in DAILY_PRICES:
        ok = ok & F.col(c).isNotNull()
    return (quotes.withColumn("trade_date", parse_day(F.col("trade_date")))
            .where(F.col("trade_date").isNotNull() & ok))


def per_file(quotes: DataFrame) -> DataFrame:
    """Clean rows, one per (file_name, trade_date): repeats within a file are copies."""
    return clean_rows(quotes).dropDuplicates(["file_name", "trade_date"])


def per_symbol(quotes: DataFrame) -> DataFrame:
    """Clean rows, one per (symbol, trade_date): the copy from the first file_name wins."""
    first = F.min_by(F.struct("file_name", *DAILY_PRICES), F.col("file_name"))
    return (clean_rows(quotes).groupBy("symbol", "trade_date").agg(first.alias("r"))
            .select("symbol", "trade_date", "r.file_name", *[F.col(f"r.{c}").alias(c) for c in DAILY_PRICES]))


def history_close(quotes: DataFrame, symbol: str, start="2010-01-01", end=None) -> DataFrame:
    """Daily closes of one symbol with start <= date < end, ascending; end defaults to today.

    Rows with a date that is not dd.MM.yyyy or a null close are dropped first;
    where copies of a date disagree, the first file_name in ascending order wins.
    """
    start_d = _dt.date.fromisoformat(str(start))
    end_c = F.current_date() if end is None else F.lit(_dt.date.fromisoformat(str(end)))
    rows = (quotes.where(F.col("symbol") == F.lit(symbol))
            .withColumn("trade_date", parse_day(F.col("trade_date")))
            .where(F.col("trade_date").isNotNull() & F.col("close").isNotNull())
            .where((F.col("trade_date") >= F.lit(start_d)) & (F.col("trade_date") < end_c)))
    return (rows.groupBy("trade_date").agg(F.min_by("close", "file_name").alias("close"))
            .orderBy("trade_date"))
