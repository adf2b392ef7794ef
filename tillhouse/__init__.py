"""Order analytics for online marketplaces on Apache Spark.

Reads six datasets (orders, items, payments, customers, products and sellers) from tables, CSV exports or
message topics, and produces cleaned tables, reports, alerts and forecasts in batch or streaming mode.
"""

__version__ = "0.1.0"
