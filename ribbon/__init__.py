"""ribbon: Spark-native analytics for corporate gifting data.

The package turns five raw extracts (companies, users, gift batches, gifts and
products) into typed staging tables, a wide enriched gift table, a company
segmentation and three marts (daily GMV, cohort acceptance rate and sender
lifetime value), plus the data-quality, reporting, streaming and modelling
jobs built on them.  Every job is a function from DataFrames (or a table
root) to a DataFrame, written with Spark's own operators so that Catalyst
plans it and the work scales with the cluster.
"""

from ribbon.config import RunConfig

__all__ = ["RunConfig"]
