"""Spark-native engine for time series that are revised after they first arrive.

Weather forecasts are the worked example: every run re-forecasts the same
three-hourly slots, so the raw table holds many revisions per slot.  The
package ingests nested provider documents and landed CSV files, keeps the
latest revision of every slot, maintains facts, dimensions and type 2 history
incrementally, and publishes only what passes its data checks.

Every operator is a function from DataFrames to DataFrames built on the
DataFrame API, so Catalyst plans and distributes all of the work.
"""

__version__ = "0.1.0"
