"""shelfwise: shop sales and stock analytics on Spark.

Operators in :mod:`shelfwise.operators` take and return DataFrames; jobs in
:mod:`shelfwise.plans` read the stored tables from a folder and compose those
operators into the reports a shop runs: revenue classes, stock velocity, days
of supply, trends, demand forecasts, restocking, alerts, imports and edits.
"""

__version__ = "0.1.0"
