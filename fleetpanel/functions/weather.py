"""Daily weather comfort score for driving."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetpanel.functions.numeric import ColumnOrName, as_column, clamp


@dataclass(frozen=True)
class ComfortParams:
    """Optimal temperature in °C, the Gaussian spread around it, and each measure's weight."""

    best_temperature: float = 20.0
    temperature_spread: float = 5.0
    temperature_weight: float = 0.05
    humidity_weight: float = 0.45
    rain_weight: float = 0.1
    wind_weight: float = 0.1
    sunshine_weight: float = 0.3


DEFAULT_COMFORT = ComfortParams()


def weather_score(
    t: ColumnOrName = "t",
    rh: ColumnOrName = "rh",
    p: ColumnOrName = "p",
    w: ColumnOrName = "w",
    s: ColumnOrName = "s",
    comfort: ComfortParams = DEFAULT_COMFORT,
) -> Column:
    """Compute a score from 0 to 1 that is higher for mild, dry, calm and sunny days.

    Returns null if any measure is null, so missing data is not mistaken for good weather.
    """
    t, rh, p, w, s = map(as_column, (t, rh, p, w, s))
    temperature_z = (t - comfort.best_temperature) / comfort.temperature_spread
    score = (
        comfort.temperature_weight * F.exp(-0.5 * temperature_z * temperature_z)
        + comfort.humidity_weight * F.when(rh > 100, 0.0).otherwise(1 - rh / 100)
        + comfort.rain_weight * (1 - F.tanh(p / 10))
        + comfort.wind_weight * F.when(w > 20, 0.0).otherwise(1 - w / 20)
        + comfort.sunshine_weight * F.when(s > 12, 1.0).otherwise(s / 12)
    )
    return clamp(score, 0.0, 1.0)
