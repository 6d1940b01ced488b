"""dockstat: delivery-appointment analytics on Apache Spark.

Sellers book delivery appointments at warehouses. This package cleans the
appointment records, joins them to facility and seller lookups, and answers two
recurring questions -- how late and how busy each site was, and how many
appointments each weekday-hour slot should expect -- plus the profiling,
sampling, cleaning, publishing and streaming jobs around them.

Every operator is a function from DataFrames to a DataFrame built from Spark's
own expressions, so Catalyst plans it and executors run it in generated code.
"""

__version__ = "0.1.0"
