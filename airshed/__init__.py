"""airshed: air-quality and weather forecasting jobs on Apache Spark.

The package turns landed sensor readings and weather-provider payloads into
gap-free daily tables, derives model features, trains sequence and boosted-tree
models with Spark, and produces seven-day forecasts with uncertainty intervals,
physical limits, air-quality classes and accuracy reports, for any number of
stations at once.

Layout:
    sources/    declared-schema readers, payload parsers and sinks
    functions/  scalar rules that return Columns (classes, calendar, limits)
    operators/  DataFrame-to-DataFrame building blocks (series, joins, metrics)
    models/     the recurrent encoder, boosted trees, quantile boosting, bundles
    plans/      end-to-end jobs, one function per query
    streaming/  incremental jobs (daily means as readings land, forecast reuse)
"""

__version__ = "0.1.0"
