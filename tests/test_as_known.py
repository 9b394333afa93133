"""Training rows as known at a past noon, on made-up writes of the feature table."""

from __future__ import annotations

import datetime as dt

import pytest

from airshed.operators.as_known import point_in_time_rows
from airshed.schema import FEATURE_ROW_COLUMNS
from airshed.sources.feature_store import feature_schema
from airshed.sources.training_sets import TrainingSets

DAY = dt.date(2025, 1, 10)


def _write(day, hours, index, temp=1.0):
    """A row dated ``DAY + day``, written ``hours`` after the start of ``DAY``."""
    values = {c: 1.0 for c in FEATURE_ROW_COLUMNS[2:]} | {"us_aqi": index, "temp": temp, "month": 1}
    at = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)
    return 1, DAY + dt.timedelta(days=day), *values.values(), at


def _rows(spark, *writes):
    found = point_in_time_rows(spark.createDataFrame(list(writes), feature_schema())).collect()
    return {(r.issued_on - DAY).days: ((r.date - DAY).days, r.us_aqi, r.label_1_day, r.label_2_day, r.label_3_day) for r in found}


def test_only_what_was_known_at_noon(spark):
    writes = [
        _write(0, 24, 10.0), _write(1, 48, 11.0), _write(2, 85, 12.0),  # the last one after noon of day 3
        _write(1, 73, 99.0),  # day 1 is corrected early on day 3
    ]
    assert _rows(spark, *writes) == {1: (0, 10.0, 12.0, None, None)}
    more = [*writes, _write(5, 144, 15.0)]
    assert _rows(spark, *more) == {
        1: (0, 10.0, 12.0, None, None), 2: (1, 11.0, None, None, 15.0), 3: (1, 99.0, None, 15.0, None), 4: (2, 12.0, 15.0, None, None),
    }


def test_incomplete_rewrites_hide_complete_rows(spark):
    writes = [_write(0, 24, 10.0), _write(1, 48, 11.0), _write(1, 73, 11.0, float("nan")), _write(4, 120, 14.0)]
    assert _rows(spark, *writes) == {1: (0, 10.0, None, None, 14.0), 2: (1, 11.0, None, 14.0, None), 3: (0, 10.0, 14.0, None, None)}
    assert _rows(spark, *writes, *writes) == _rows(spark, *writes)


def test_stored_versions_never_change(spark, tmp_path):
    sets = TrainingSets(spark, str(tmp_path))
    first = sets.save("first", spark.range(3)).count()
    with pytest.raises(Exception):
        sets.save("first", spark.range(5))
    sets.save("second", spark.range(5))
    assert (first, sets.load("first").count(), sets.load("second").count()) == (3, 3, 5)
    with pytest.raises(ValueError):
        sets.load("../elsewhere")
