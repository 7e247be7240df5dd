"""changelake: change-data capture analytics on Spark.

Row changes of keyed source tables are landed as JSON-lines bronze files,
loaded into raw change logs, reduced to typed current state, and built into
dimensions, an incrementally merged fact and Type-2 history, with data checks
over whole tables.  Every step is a DataFrame or Structured Streaming job.
"""

__version__ = "0.1.0"
