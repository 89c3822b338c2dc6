"""Structured Streaming jobs.

The ingest pipeline is one checkpointed query.  Redeliveries are removed by a
keyed stateful processor; every other step runs per micro-batch in
``foreachBatch`` with the batch operators.  Order-dependent branches keep
small keyed state tables whose writes are keyed by batch id, so a retried
micro-batch rewrites exactly what it wrote before.
"""
