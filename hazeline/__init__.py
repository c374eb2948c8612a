"""hazeline: city air-quality analytics on Spark.

The library turns crawled CSV lines, fetched HTML history pages, an update
log, stored weather answers and user questions into typed daily readings,
marts, reports, a streaming serving table, a model of the air quality index
and answers to questions.  Every function takes and returns DataFrames (or
Columns); the caller owns the session, the paths and connection options.
"""

from hazeline.schema import READINGS_COLUMNS, READINGS_SCHEMA

__all__ = ["READINGS_COLUMNS", "READINGS_SCHEMA"]
