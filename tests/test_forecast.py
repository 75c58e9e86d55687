"""The throughput forecast: held-out error, and no look into the future."""

import math

from quayside.plans import forecast


def test_forecast_of_steady_and_missing_months(spark):
    rows = [("a", y, m, 10.0) for y in (2021, 2022) for m in range(1, 13)] + [("b", 2022, 12, 24.0), (None, 2021, 1, 1.0), ("late", 2023, 1, 5.0)]
    months = spark.createDataFrame(rows, "LOC_KEY string, YEAR int, MONTH int, TEU double")
    got = {(r.LOC_KEY, r.MONTH): r.PREDICTED_TEU for r in forecast.forecast_year(months, 2023).collect()}
    assert {key for key, _ in got} == {"a", "b", None} and len(got) == 36
    assert all(9 < got["a", m] < 11.5 for m in range(1, 13)) and 0 < got["b", 6] < 3
    past = forecast.forecast_year(months.filter("YEAR < 2023"), 2023)
    assert {(r.LOC_KEY, r.MONTH): r.PREDICTED_TEU for r in past.collect()} == got
    assert forecast.forecast_year(months.filter("false"), 2023).count() == 0
