"""Features derived from sensor values and reading timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import day

from heliofit.functions.numbers import divide, nan_to_null, replace_zero
from heliofit.functions.sql import with_columns
from heliofit.functions.times import season, utc_date, utc_hour

_POWER = "voltage * current"
_TEMP_DIFFERENTIAL = "module_temperature - temperature"

# Replace zero readings with a small value to avoid division by zero.
_IRRADIANCE = replace_zero("irradiance", 0.001)
_PANEL_AGE = replace_zero("panel_age", 0.0001)
_PRESSURE = replace_zero("pressure", 1)

FORMULAS = {
    "power": _POWER,
    "temp_differential": _TEMP_DIFFERENTIAL,
    "power_irradiance_ratio": f"{_POWER} / {_IRRADIANCE}",
    "soiling_impact": "soiling_ratio * irradiance",
    "maintenance_frequency": f"maintenance_count / {_PANEL_AGE}",
    "age_efficiency_factor": "panel_age * soiling_ratio",
    "humidity_temperature_interaction": "humidity * temperature",
    "wind_cooling_effect": f"wind_speed * ({_TEMP_DIFFERENTIAL})",
    "performance_efficiency": divide(_POWER, f"{_IRRADIANCE} * (1 + panel_age)"),
    "soiling_degradation": "panel_age * soiling_ratio",
    "environmental_stress": "humidity * temperature * cloud_coverage",
    "wind_chill_effect": divide("wind_speed", "module_temperature + 1"),
    "pressure_normalized_power": f"{_POWER} / {_PRESSURE}",
}


def derive_features(imputed: DataFrame) -> DataFrame:
    """Add the physical and interaction features. Infinities are preserved; NaN becomes null."""
    return with_columns(
        imputed, {name: nan_to_null(sql) for name, sql in FORMULAS.items()}
    )


def derive_time_features(
    readings: DataFrame, timestamp_col: str = "measured_at"
) -> DataFrame:
    """Add ``hour_of_day``, ``day_of_month`` and ``season``, all in UTC."""
    date = utc_date(timestamp_col)
    return readings.withColumns(
        {
            "hour_of_day": utc_hour(timestamp_col),
            "day_of_month": day(date),
            "season": season(date),
        }
    )
