"""churnwise: customer-retention analytics on Spark.

Cleans and profiles customer exports, derives and encodes model features,
trains and evaluates churn classifiers with Spark ML, scores customers into
risk tiers and monitors deployed models against observed outcomes.  Every
operator takes and returns DataFrames, so the same code runs on a laptop or
a cluster.
"""

__version__ = "0.1.0"
