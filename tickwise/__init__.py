"""tickwise: Spark jobs for stock-quote feeds.

Decodes pipe-delimited quote frames carried in JSON envelopes on a message log
into typed ticks, builds keyed serving tables (trades, order book, market
statistics, foreign-investor flow, daily reference prices, rolling windows) and
answers dashboard and data-quality questions over them.  Every job is a plain
``DataFrame -> DataFrame`` function, shared by batch and Structured Streaming.
"""

__version__ = "0.1.0"
