"""Batch analytics for marketplace order data on Apache Spark.

Load the nine tables of a shop platform's export, clean them, join them into
wide order tables and report on sellers, products, customers, deliveries and
months.  Every operator is a function from DataFrames to a DataFrame built
from native Spark expressions; ``marketlens.plans.jobs`` has one runnable job
per report or dataset.
"""

__version__ = "0.1.0"
