"""shelfcast: retail demand-potential analytics on PySpark.

Raw order lines, outlet master data, GPS fixes, distributor seasonality and
holidays go through Bronze, Silver and Gold layers. Declarative data-quality
rules quarantine bad rows with their reasons, the clean data is profiled,
per-outlet features are built, and every outlet gets an estimate of the most
it could sell in the target month, lifted toward its peer group.

Every operator is a function from DataFrames to DataFrames, so they compose
with ``DataFrame.transform`` and let Catalyst plan the whole flow.
"""

__version__ = "0.1.0"
