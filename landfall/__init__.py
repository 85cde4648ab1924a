"""landfall: data-lake ingestion and analytics on Spark.

Deliveries of ``;``-separated files land in a landing zone with a descriptor
each. landfall gates them, loads them with the schemas their descriptors
declare, merges their inserts, updates and deletes into current tables whose
columns change over time, reports on and profiles every load, and rebuilds
data-mart dimensions from the result, all with DataFrames and Spark SQL.
"""

__version__ = "0.1.0"
