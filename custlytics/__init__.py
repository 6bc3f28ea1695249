"""Customer analytics on Spark.

DataFrame transformations over an e-commerce warehouse (customers, orders, order
lines, catalog, promotions and engagement events): analysis-ready joins, data
quality audits, purchase cadence, recency/frequency/monetary and purchase-journey
features, churn and lifetime-value models with Spark ML, and campaign targeting.

Every operator takes and returns DataFrames, so plans stay lazy and Catalyst
sees the whole query; only model parameters and single-row statistics reach the
Spark driver.
"""

from custlytics.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
