"""Adding a data source as a feed of its own: described once, then trained, registered and applied like the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedcast.feeds import FeedSpec, WireField
from feedcast.models import training
from feedcast.operators.training_sets import training_set
from feedcast.plans.modelling import working_registry
from feedcast.session import new_work_dir
from feedcast.sources.tables import read_table

# User events: what is the value of a user's event four events ahead? Events of one instant are told apart by their other columns.
EVENTS = FeedSpec(
    name="events", topic="feed.events", table="events", key="user_id", measure="value", target_tag="value",
    model_name="rf_events", model_prefix="events_model", cadence_seconds=60, label_offset=4, task="regress", best_mode="min",
    wire_fields=(WireField("event_id", "event_id", "bigint"), WireField("user_id", "user_id", "bigint"),
                 WireField("ts", "timestamp", "bigint"), WireField("event_type", "event_type", "string"), WireField("value", "value", "float")),
    null_policy="drop first", time_column="ts", order_columns=("event_id", "value", "event_type"), carried=("event_id",),
    lookback_seconds=None, finite_only=True,
)


def onboard_feed(spark: SparkSession, tables_dir: str, spec: FeedSpec = EVENTS, now: int | None = None, fmt: str = "parquet",
                 options: dict | None = None, model_root: str | None = None, registry_path: str | None = None,
                 seed: int = training.DEFAULT_SEED) -> DataFrame:
    """Train, save and register a model for a described feed, load it again and apply it to every labelled reading.

    The history comes from the table ``spec.table`` in the given format, with the reader's options (for formats that are no
    files, the options name the store and the table). Returns the carried columns, the entity, ``target`` and ``prediction``.
    """
    history = read_table(spark, tables_dir, spec.table, fmt, options)
    data = training.materialise(training_set(spec, history, now))
    _, run = training.train_and_register(spark, spec, data, model_root or new_work_dir(spark, "models"),
                                         working_registry(spark, tables_dir, registry_path), seed=seed)
    scored = training.score(training.load_model(run.first()["model_path"]), data)
    return scored.select(*spec.carried, spec.key, F.col(training.LABEL), "prediction")
