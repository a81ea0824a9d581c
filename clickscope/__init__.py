"""Click-log analytics on Spark.

Turns ad-click logs into behavioural features (running attribution rate, time since
the source's previous click, clicks in a ten-minute span), profiles and cleans the
log, ingests landed CSV files, and trains, saves, explains and applies a regression
tree that scores how likely each click is to be attributed.

Everything is expressed with Spark's DataFrame, SQL, MLlib and Structured Streaming
APIs, so the same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
