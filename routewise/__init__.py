"""routewise: parcel-route timeliness reports on Spark.

Builds daily and period route reports from landed performance and delay
files, and verifies province action plans against them.
"""

__version__ = "0.1.0"
