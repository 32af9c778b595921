"""Portfolio-assistant analytics on Spark.

Risk and exposure for every client, earnings-report search, tool-call answers,
trace roll-ups, rule judges and reviewer-label analysis, expressed as DataFrame,
Spark SQL and Structured Streaming jobs.
"""

__version__ = "0.1.0"
