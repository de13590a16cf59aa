"""shelfmark: pricing analytics for a wholesale grocery marketplace on Apache Spark.

Every job is a function from DataFrames to a DataFrame.  The modules follow the
data flow of the pricing day:

* ``sources``   - declared table schemas, readers and sinks
* ``functions`` - column helpers shared by the jobs (rounding, validity joins, ...)
* ``operators`` - sales facts, demand, stock, margin, market, decisions,
  discount audiences, publishing, matching and reports
* ``plans``     - the scheduled runs composed from the operators
* ``streaming`` - Structured Streaming versions of the intraday aggregates
"""

__version__ = "0.1.0"
