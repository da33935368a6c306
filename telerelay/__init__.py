"""Vehicle telemetry relay and averaging on Spark.

The change feed of object writes is relayed, for one bucket and one numeric
field, to a metric topic as six-decimal text; the metric topic is averaged
into a running mean published over MQTT.  ``telerelay.jobs`` runs every job
over a folder of captured topics; the operators in ``telerelay.operators``
run unchanged on live streams.
"""
