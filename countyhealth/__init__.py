"""County health panel on Spark.

Relates county-level social indicators to emergency-room use: yearly indicator
release files are stacked into a panel, patient bundles are flattened into
emergency visits, and both are aligned by release year and county through a
ZIP-to-county crosswalk.  Every step is a DataFrame transformation built from
Spark's own expressions, so the same code runs on a laptop sample or a cluster.
"""

__version__ = "0.1.0"
