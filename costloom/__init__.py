"""Cloud cost and usage analytics on Apache Spark.

Prices metered usage, exports and loads JSON billing files, curates them into a typed fact table, reports
spend, and detects and explains cost spikes. See the README for an overview of the sub-packages.
"""

__version__ = "0.1.0"
