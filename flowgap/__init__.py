"""flowgap: passive TCP measurement on Spark.

Packet captures become DataFrames; connections are matched segment-to-ACK,
their send and ACK gaps are reduced to per-connection summaries, and a hinge
model per link estimates available rate and capacity. Every operator is
a ``DataFrame -> DataFrame`` function that runs across all captures at once.
"""

__version__ = "0.1.0"
