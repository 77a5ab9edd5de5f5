"""Air-quality bands of a PM2.5 reading (µg/m³)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Band names and their upper bounds, best to worst. Only the first bound is
# strict (< 12); the others include their bound (<= 35, ... <= 250).
BAND_GOOD = "Dobre"
BAND_MODERATE = "Umiarkowane"
BAND_UNHEALTHY_SENSITIVE = "Niezdrowe dla chorych"
BAND_UNHEALTHY = "Niezdrowe"
BAND_VERY_UNHEALTHY = "Bardzo niezdrowe"
BAND_HAZARDOUS = "Niebezpieczne"
BANDS = (BAND_GOOD, BAND_MODERATE, BAND_UNHEALTHY_SENSITIVE, BAND_UNHEALTHY,
         BAND_VERY_UNHEALTHY, BAND_HAZARDOUS)


def pm25_band(pm25: Column, null_band: str | None = None) -> Column:
    """Band of a PM2.5 value.

    NaN compares above every number, so it lands in the worst band. A null value
    also falls through to the worst band unless ``null_band`` names another one
    (reports show a missing reading as the best band).
    """
    band = (
        F.when(pm25 < 12, F.lit(BAND_GOOD))
        .when(pm25 <= 35, F.lit(BAND_MODERATE))
        .when(pm25 <= 55, F.lit(BAND_UNHEALTHY_SENSITIVE))
        .when(pm25 <= 150, F.lit(BAND_UNHEALTHY))
        .when(pm25 <= 250, F.lit(BAND_VERY_UNHEALTHY))
        .otherwise(F.lit(BAND_HAZARDOUS))
    )
    if null_band is not None:
        band = F.when(pm25.isNull(), F.lit(null_band)).otherwise(band)
    return band
