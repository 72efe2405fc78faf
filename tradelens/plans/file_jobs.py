"""File-output jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import daily as D
from tradelens.operators import features as FT
from tradelens.session import run_dir
from tradelens.sources import files as FS
from tradelens.sources.tables import read_table


def scaled_daily_files(quotes: DataFrame) -> DataFrame:
    """Each daily file scaled alone: valid rows, one per date, z-scored over the file."""
    rows = D.per_file(quotes).drop("symbol")
    return FT.zscore(rows, ["file_name"], D.DAILY_PRICES).select("file_name", "trade_date", *D.DAILY_PRICES)


def scaled_csv_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write one scaled CSV with a header per daily file, then read the files back."""
    out = run_dir(spark, "scaled-csv")
    FS.write_daily_csv(scaled_daily_files(read_table(spark, folder, "daily_quotes")), out)
    back = FS.read_partitioned_csv(spark, out, "trade_date date, open double, high double, low double, "
                                               "close double, file_name string")
    return back.select("file_name", "trade_date", *D.DAILY_PRICES)


SCALED_CSV_SQL = """
WITH r AS (
  SELECT DISTINCT ON (file_name, d) file_name, d AS trade_date, open, high, low, close
  FROM (SELECT *, try_strptime(trade_date, '%d.%m.%Y')::DATE AS d FROM daily_quotes)
  WHERE d IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL),
s AS (
  SELECT file_name,
         avg(open) AS mo, CASE WHEN min(open) = max(open) THEN 0 ELSE stddev_pop(open) END AS so,
         avg(high) AS mh, CASE WHEN min(high) = max(high) THEN 0 ELSE stddev_pop(high) END AS sh,
         avg(low) AS ml, CASE WHEN min(low) = max(low) THEN 0 ELSE stddev_pop(low) END AS sl,
         avg(close) AS mc, CASE WHEN min(close) = max(close) THEN 0 ELSE stddev_pop(close) END AS sc
  FROM r GROUP BY file_name)
SELECT file_name, trade_date,
       CASE WHEN so = 0 THEN 0 ELSE (open - mo) / so END AS open,
       CASE WHEN sh = 0 THEN 0 ELSE (high - mh) / sh END AS high,
       CASE WHEN sl = 0 THEN 0 ELSE (low - ml) / sl END AS low,
       CASE WHEN sc = 0 THEN 0 ELSE (close - mc) / sc END AS close
FROM r JOIN s USING (file_name)"""
