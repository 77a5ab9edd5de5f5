"""Spark-native engine for analysing and forecasting keyed sensor feeds.

The package decodes broker messages into typed readings, derives calendar and
sliding-window features with one code path for batch and streaming, builds
look-ahead training sets, trains and registers MLlib models, scores live
streams with the best registered model and reports on history, forecasts,
feed completeness and model quality.

Sub-packages:
    sources    -- table scans, message streams and sinks
    functions  -- column expressions (decoding, calendar, bands, display)
    operators  -- DataFrame -> DataFrame building blocks
    models     -- feature encoding, training, evaluation, registry
    plans      -- batch jobs over a folder of tables, one per report or task
    streaming  -- Structured Streaming jobs
"""

from feedcast.feeds import AIR, BIKES, QUEUES, FEEDS, FeedSpec

__all__ = ["AIR", "BIKES", "QUEUES", "FEEDS", "FeedSpec"]
