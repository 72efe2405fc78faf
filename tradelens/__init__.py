"""Market-trade analytics on Spark.

Ingests trade feeds (JSON frames, bare Avro messages), lands and deduplicates
trades, builds OHLC bars, scales them into sliding sequences, scores and trains
a two-layer LSTM as Spark jobs, and reports predictions and their errors for
any number of symbols. Everything is a DataFrame transformation or a
Structured Streaming query keyed by symbol.
"""

__all__ = ["session"]
