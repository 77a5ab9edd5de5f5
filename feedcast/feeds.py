"""Feed specifications.

Every feed-specific fact lives in one frozen :class:`FeedSpec`, so that a new
feed is a new spec rather than new code: where its messages arrive, how the
wire fields map to typed columns, which column is the entity key and which is
the measure, how many readings ahead the training label lies, and how the
trained model is evaluated.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedcast.functions.bands import pm25_band

# Time constants of the forecasting service (seconds).
LOOKBACK_SECONDS = 691_200  # training history: eight days before "now"
FORECAST_HORIZON_SECONDS = 14_400  # a forecast refers to four hours after its reading
RETRAIN_PERIOD_SECONDS = 86_400  # the training service runs once a day
DEFAULT_AS_OF = 1_711_929_600  # 2024-04-01T00:00:00Z, "now" of the archived snapshot
DEFAULT_REPORT_DAY = "2024-03-31"  # reporting day of the archived snapshot
# Default report range (epoch seconds, both bounds strict): 2024-03-15 to 2024-03-29 UTC.
DEFAULT_RANGE_FROM = 1_710_460_800
DEFAULT_RANGE_TO = 1_711_670_400

# Reports and calendar features use the city's local time.
LOCAL_TIME_ZONE = "Europe/Warsaw"

# Sliding-window smoothing: 5-minute windows, a new one every minute, and an
# allowed lateness equal to the window length on streams.
WINDOW_SECONDS = 300
SLIDE_SECONDS = 60

# Report display: keep every 15th forecast of minute-cadence feeds.
THIN_EVERY = 15


@dataclass(frozen=True)
class WireField:
    """One JSON field of a message and the typed column it becomes."""

    wire: str
    column: str
    dtype: str  # "string", "int", "bigint" or "float"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    topic: str
    table: str
    key: str
    measure: str
    target_tag: str
    model_name: str
    model_prefix: str
    cadence_seconds: int
    label_offset: int
    task: str  # "classify" or "regress"
    best_mode: str  # "max" (accuracy) or "min" (RMSE)
    wire_fields: tuple[WireField, ...]
    # Feature preparation, in this order: drop raw columns, add calendar parts, make columns
    # categorical, smooth, add derived columns; null_policy says where incomplete rows go.
    feature_drops: tuple[str, ...] = ()
    calendar_parts: tuple[str, ...] = ("hour", "minute", "day_of_week")
    derived: tuple[tuple[str, Callable[[], Column]], ...] = field(default=(), compare=False, hash=False)
    categorical: tuple[str, ...] = ()
    # "keep": nulls stay in the features (rows are dropped once labelled);
    # "drop": incomplete rows are dropped last; "drop first": before any smoothing.
    null_policy: str = "drop"
    smoothing: bool = False
    # Column whose later value is the training label (default: the measure).
    label_source: str | None = None
    # For histories with a layout of their own: the column that holds the time as a timestamp instead of epoch
    # seconds; columns that order readings of one entity and time; columns that go along but are no
    # features; how far back training looks (None: the whole history); whether rows with an infinite number are dropped.
    time_column: str | None = None
    order_columns: tuple[str, ...] = ()
    carried: tuple[str, ...] = ()
    lookback_seconds: int | None = LOOKBACK_SECONDS
    finite_only: bool = False

    @property
    def label_column(self) -> str:
        return self.label_source or self.measure

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.wire_fields]


def _fields(spec: str) -> tuple[WireField, ...]:
    out = []
    for line in spec.strip().splitlines():
        wire, column, dtype = line.split()
        out.append(WireField(wire, column, dtype))
    return tuple(out)


AIR = FeedSpec(
    name="air",
    topic="feed.air",
    table="air_readings",
    key="name",
    measure="pm25",
    target_tag="pm25",
    model_name="rf_air",
    model_prefix="air_model",
    cadence_seconds=3600,
    label_offset=4,
    task="classify",
    best_mode="max",
    # wire name, archive column, type -- in archive column order
    wire_fields=_fields(
        """
        name name string
        v timestamp bigint
        co co float
        h h float
        lat lat float
        long long float
        no2 no2 float
        o3 o3 float
        p p float
        pm10 pm10 float
        pm25 pm25 float
        so2 so2 float
        t t float
        w w float
        tz tz string
        """
    ),
    feature_drops=("tz",),
    calendar_parts=("hour", "day_of_week"),
    derived=(("band", lambda: pm25_band(F.col("pm25"))),),
    null_policy="keep",
    label_source="band",
)

BIKES = FeedSpec(
    name="bikes",
    topic="feed.bikes",
    table="bike_readings",
    key="station_id",
    measure="num_bikes_available",
    target_tag="num_bikes_available",
    model_name="rf_bikes",
    model_prefix="bikes_model",
    cadence_seconds=60,
    label_offset=240,
    task="regress",
    best_mode="min",
    wire_fields=_fields(
        """
        station_id station_id bigint
        timestamp timestamp bigint
        num_bikes_available num_bikes_available int
        mechanical mechanical int
        ebike ebike int
        num_docks_available num_docks_available int
        numbikesavailable numbikesavailable int
        numdocksavailable numdocksavailable int
        station_code station_code int
        is_installed is_installed string
        is_renting is_renting string
        is_returning is_returning string
        """
    ),
    feature_drops=("numbikesavailable", "numdocksavailable", "station_code"),
    null_policy="drop first",
    categorical=("station_id", "is_installed", "is_renting", "is_returning"),
)

QUEUES = FeedSpec(
    name="queues",
    topic="feed.queues",
    table="queue_readings",
    key="group_id",
    measure="queue_length",
    target_tag="queue_length",
    model_name="rf_queues_mavg",
    model_prefix="queues_model",
    cadence_seconds=60,
    label_offset=240,
    task="regress",
    best_mode="min",
    wire_fields=_fields(
        """
        idGrupy group_id bigint
        timestamp timestamp bigint
        liczbaKlwKolejce queue_length int
        liczbaCzynnychStan open_counters int
        nazwaGrupy group_name string
        literaGrupy group_letter string
        czasObslugi service_time int
        lp ordinal string
        aktualnyNumer current_ticket string
        status status string
        """
    ),
    feature_drops=("service_time", "ordinal", "status", "current_ticket"),
    smoothing=True,
)

FEEDS: dict[str, FeedSpec] = {f.name: f for f in (AIR, BIKES, QUEUES)}


def register_feed(spec: FeedSpec) -> FeedSpec:
    """Make a new feed known to the jobs that take feed names (archive, scoring, statistics)."""
    if spec.name in FEEDS and FEEDS[spec.name] != spec:
        raise ValueError(f"a different feed named {spec.name!r} is already registered")
    FEEDS[spec.name] = spec
    return spec


def feed(name: str) -> FeedSpec:
    try:
        return FEEDS[name]
    except KeyError:
        raise ValueError(f"unknown feed {name!r}; known feeds: {sorted(FEEDS)}") from None
