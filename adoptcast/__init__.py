"""adoptcast: indicator analytics and event-aware forecasting on Apache Spark.

Every operator is a ``DataFrame -> DataFrame`` transformation built from
Spark's own functions, so one job handles any number of entities, series and
events.  The packages are:

``sources``    reading, cleaning and writing the record tables and parameter files
``functions``  column expressions shared by the operators (text, dates, curves)
``operators``  the analytics: records, series windows, profiles, impacts, trends, forecasts
``plans``      one job per named query, taking ``(spark, data_dir)``
``streaming``  continuous ingestion and incremental forecast refresh
"""

__version__ = "0.1.0"
