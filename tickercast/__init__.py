"""tickercast: a Spark-native news-sentiment and next-close forecasting pipeline.

Raw news and daily-price API responses land as JSON text. The library validates
and flattens them, scores article sentiment, deduplicates both feeds into a
daily panel per ticker, builds time-series features, fits one least-squares
model per ticker, forecasts the next session's close and evaluates those
forecasts once prices settle. Every step is a DataFrame-to-DataFrame function,
so the same code runs for five tickers or for tens of thousands.
"""

__version__ = "0.1.0"
