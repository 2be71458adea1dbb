"""Panel time-series analytics on Spark.

Hourly measurement panels (many series keyed by ``series_id``) are cleaned,
split, diagnosed, forecast, scored and monitored with DataFrame-to-DataFrame
functions built from Spark SQL expressions and window specs.  Python runs
inside tasks only where a small model is solved per group.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
