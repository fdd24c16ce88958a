"""citymesh: an urban mobility integration engine on PySpark.

It harmonises and cleans trip records of four transport modes, places
points of interest into taxi zones with a distributed point-in-polygon
join, derives daily weather features and joins the three into one
zone-by-date table.  Every operator is a function from DataFrames to a
DataFrame built from Spark's own functions, so Catalyst plans the work
and it scales with the cluster.
"""

__version__ = "0.1.0"
