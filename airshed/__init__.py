"""airshed: air-quality time series on Spark.

Turns hourly weather and pollution readings from any number of stations into
daily US air quality indices, lag features and statistics; keeps a stored
feature table current in batch or with Structured Streaming; trains, scores and
explains regression models; and produces recursive three-day forecasts.

Every operator is a ``DataFrame -> DataFrame`` function keyed by ``station_id``.
"""

from airshed.session import configure_session, work_path

__all__ = ["configure_session", "work_path"]
