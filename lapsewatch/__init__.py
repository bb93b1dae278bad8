"""lapsewatch: customer retention analytics on Spark DataFrames.

Retail invoice lines are cleaned, rolled up into one feature row per
customer, labelled for churn, explored, split, prepared and fed to MLlib
classifiers; trained models score customer records from tables or
streams. Every step is a DataFrame transformation so that the same code
runs on a laptop and on a cluster.
"""

__all__ = ["__version__"]
__version__ = "0.2.0"
