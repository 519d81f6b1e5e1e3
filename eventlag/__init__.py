"""eventlag: outbreak-to-recall lag analytics on Spark.

Lands recall API replies and outbreak CSV exports, loads them into raw tables, stages
them into typed rows, links each food outbreak to its earliest keyword-matching recall
within a window, and summarises the lag in gold marts. Every step is a DataFrame
function, so Catalyst plans and the cluster runs it.
"""

__version__ = "0.1.0"
