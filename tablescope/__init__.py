"""tablescope: automatic exploratory analysis of large tables on Apache Spark.

Every operator takes a DataFrame and returns a lazy DataFrame. The work runs as
Spark SQL (aggregations, joins, windows over reduced rows) and MLlib; only
results bounded by the number of columns or by an explicit ``k`` reach the
driver, and only where the next step of a plan depends on them (column roles,
bin edges, chart keys).
"""

__version__ = "0.1.0"
