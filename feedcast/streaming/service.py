"""The services: periodic retraining, and scoring that follows the best model.

``ScoringService`` keeps scoring the live stream and takes up newly registered models each period.

``scoring_cycle`` scores everything that has arrived with the feeds' current
best registered models and then runs one training pass. Each cycle restarts
the scoring query on the same checkpoint, so no message is scored twice or
skipped, and each prediction record names the model that produced it. Models
are applied after the window aggregate, so a new model leaves the query's
state compatible with its checkpoint.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession

from feedcast.feeds import FEEDS, RETRAIN_PERIOD_SECONDS
from feedcast.plans.modelling import retrain_feeds
from feedcast.sources.messages import message_stream
from feedcast.sources.sinks import drain
from feedcast.streaming.scoring import append_predictions, best_models, score_all_feeds

_log = logging.getLogger(__name__)


def score_with_best_models(spark: SparkSession, source_path: str, registry_path: str, sink: str,
                           checkpoint: str, feeds=tuple(FEEDS)) -> dict[str, str]:
    """Score all available messages with each feed's best model; return the models used."""
    paths = best_models(spark, registry_path, feeds)
    drain(append_predictions(score_all_feeds(message_stream(spark, source_path, feeds=feeds), paths), sink, checkpoint))
    return paths


def scoring_cycle(spark: SparkSession, source_path: str, tables_dir: str, registry_path: str, model_root: str,
                  sink: str, checkpoint: str, feeds=tuple(FEEDS), now: int | None = None) -> DataFrame:
    """One cycle of the combined service: score, then retrain and register.

    Returns the registry rows of the new models.
    """
    score_with_best_models(spark, source_path, registry_path, sink, checkpoint, feeds)
    return retrain_feeds(spark, tables_dir, feeds, int(time.time()) if now is None else now,
                         model_root, registry_path)


def run_training_service(spark: SparkSession, tables_dir: str, registry_path: str, model_root: str,
                         feeds=tuple(FEEDS), period_seconds: int = RETRAIN_PERIOD_SECONDS,
                         passes: int | None = None, now: int | None = None) -> None:
    """Start a training pass once per period (``passes`` bounds the count).

    A pass that fails is logged, and the service goes on. Each pass trains on the history before the clock, or before ``now`` when
    given (for example to rebuild models of an archived snapshot).
    """
    done = 0
    while passes is None or done < passes:
        started = time.time()
        as_of = int(started) if now is None else int(now)
        try:
            retrain_feeds(spark, tables_dir, feeds, as_of, model_root, registry_path)
        except Exception:
            _log.exception("a training pass failed; the next one starts as planned")
        done += 1
        if passes is not None and done >= passes:
            break
        time.sleep(max(0.0, period_seconds - (time.time() - started)))


class ScoringService:
    """Scores the live stream of the chosen feeds into one predictions table, following the best models.

    ``begin_period`` takes each feed's best run registered by then. Only if that changes a model does the query start anew; it
    goes on from its checkpoint, and the sink's log leaves out what an interrupted batch had written, so that no message is
    lost or scored twice. If a feed has no usable run, nothing starts and its messages wait.
    """

    def __init__(self, spark: SparkSession, registry_path: str, sink: str, checkpoint: str, feeds=tuple(FEEDS),
                 source_path: str | None = None, fmt: str = "parquet", options: dict | None = None, processing_time: str = "1 minute"):
        self.spark, self.registry_path, self.sink, self.checkpoint, self.feeds = spark, registry_path, sink, checkpoint, tuple(feeds)
        self.source_path, self.fmt, self.options, self.processing_time = source_path, fmt, options, processing_time
        self.models: dict[str, str] = {}
        self.query = None

    def begin_period(self, at: int) -> dict[str, str]:
        """Score with the best models registered by ``at`` (epoch seconds) from now on; return them."""
        models = best_models(self.spark, self.registry_path, self.feeds, as_of=at)
        if self.query is None or not self.query.isActive or models != self.models:
            self.stop()
            messages = message_stream(self.spark, self.source_path, self.fmt, self.options, feeds=self.feeds)
            self.query = append_predictions(score_all_feeds(messages, models), self.sink, self.checkpoint,
                                            processing_time=self.processing_time)
            self.models = models
        return models

    def wait(self, seconds: float) -> None:
        """Let the query run for a while; raises its error if it fails."""
        self.query.awaitTermination(max(1, round(seconds)))

    def stop(self) -> None:
        if self.query is not None:
            self.query.stop()


def run_scoring_service(service: ScoringService, period_seconds: int = RETRAIN_PERIOD_SECONDS, periods: int | None = None) -> None:
    """Run a scoring service, choosing the models anew each period (``periods`` bounds their number)."""
    done = 0
    try:
        while periods is None or done < periods:
            started = time.time()
            service.begin_period(int(started))
            service.wait(started + period_seconds - time.time())
            done += 1
    finally:
        service.stop()
