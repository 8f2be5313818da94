"""Predict hourly trip counts from calendar and weather features."""

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokework.functions.text import ascii_lower
from spokework.weather import riding

# Keywords in the reported conditions that each become a separate feature.
_CONDITION_WORDS = (
    "cloud",
    "overcast",
    "fog",
    "rain",
    "sleet",
    "snow",
    "storm",
    "light",
    "heavy",
)

_CONDITION_KEYWORDS = ("temp", "rain", "wind_speed")


def build_hourly_dataset(trips: DataFrame, observations: DataFrame) -> DataFrame:
    """Return one row per observed hour with its weather features and ``num_trips``, which may be 0."""
    conditions = ascii_lower(F.col("weather_conditions"))
    hourly_weather = (
        observations.where(F.col("observation_time").isNotNull())
        .groupBy(riding.observation_hour())
        .agg(
            *(
                F.avg(conditions.contains(w).cast("int")).alias(f"is_{w}")
                for w in _CONDITION_WORDS
            ),
            *(F.avg(name).alias(name) for name in _CONDITION_KEYWORDS),
        )
    )
    return hourly_weather.join(
        riding.count_trips_by_hour(trips), "start_hour", "left"
    ).fillna(0, "num_trips")


def fit_demand(dataset: DataFrame) -> PipelineModel:
    """Fit a Poisson regression in which hour, season and weather each scale the expected count.

    Outlying counts and readings are not removed. Readings pass through a saturating transform (tanh),
    so predictions cannot overflow. If the dataset contains no trips, the model predicts 0.
    """
    train_df = _with_features(dataset)
    if dataset.where(F.col("num_trips") > 0).isEmpty():
        zero_predictor = SQLTransformer(
            statement="SELECT *, 0D AS predicted_trips FROM __THIS__"
        )
        return Pipeline(stages=[zero_predictor]).fit(train_df)
    stages = [
        OneHotEncoder(
            inputCol="time_slot", outputCol="time_slots", handleInvalid="keep"
        ),
        VectorAssembler(
            inputCols=["time_slots", *_numeric_features()], outputCol="features"
        ),
        GeneralizedLinearRegression(
            family="poisson",
            labelCol="num_trips",
            predictionCol="predicted_trips",
            regParam=1e-3,
            maxIter=50,
            tol=1e-2,
        ),
    ]
    return Pipeline(stages=stages).fit(train_df)


def predict_demand(dataset: DataFrame, model: PipelineModel) -> DataFrame:
    """Return ``start_hour``, the actual ``num_trips`` and the model's ``predicted_trips``."""
    predictions = model.transform(_with_features(dataset))
    return predictions.select("start_hour", "num_trips", "predicted_trips")


def _with_features(dataset: DataFrame) -> DataFrame:
    is_weekend = (F.weekday("start_hour") >= 5).cast("int")
    return dataset.withColumns(
        {"time_slot": F.hour("start_hour") + 24 * is_weekend, **_numeric_features()}
    )


def _numeric_features() -> dict[str, Column]:
    season_angle = F.dayofyear("start_hour") * (2 * math.pi / 365.25)
    scaled_temp = 4 * F.tanh(F.col("temp") / 40)
    features = {
        "season_sin": F.sin(season_angle),
        "season_cos": F.cos(season_angle),
        "temp_unknown": F.col("temp").isNull().cast("double"),
        "warmth": scaled_temp,
        "warmth_squared": scaled_temp**2,
        "wetness": 2 * F.tanh(F.col("rain") / 4),
        "wind": 5 * F.tanh(F.col("wind_speed") / 50),
        **{f"is_{word}": F.col(f"is_{word}") for word in _CONDITION_WORDS},
    }
    return {name: F.coalesce(value, F.lit(0.0)) for name, value in features.items()}
