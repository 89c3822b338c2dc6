"""gearwatch: machine-telemetry analytics on Spark.

Every operator is a ``DataFrame -> DataFrame`` function that composes with
``DataFrame.transform``; the same operator serves batch and streaming input
wherever it needs no state.  Packages:

* ``sources``   - readers with fixed schemas (device log, alert topic, registry)
* ``functions`` - column expressions shared by operators (JSON typing, epoch-ms time)
* ``operators`` - ingest, registry, windows, detectors, alerts, scoring, points
* ``sinks``     - topics, lake, hot store, alert history
* ``plans``     - end-to-end batch jobs over a folder of tables
* ``streaming`` - Structured Streaming jobs with checkpointed state
"""

__version__ = "0.1.0"
