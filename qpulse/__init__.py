"""qpulse: Spark-native analytics for quantum-experiment results and device telemetry.

The package is a library of ``DataFrame -> DataFrame`` operators plus job
functions that bind them to stored tables:

* ``qpulse.sources``   - table loading and message validation (probes, iteration
  messages, task and request bodies).
* ``qpulse.functions`` - reusable column expressions (ISO-8601 parsing, epoch
  windows, JSON helpers, bit arithmetic).
* ``qpulse.operators`` - the analytics: backend health, optimizer telemetry,
  experiment ledger, calibration gate, measurement analytics, similarity search
  and operational metrics.
* ``qpulse.streaming`` - Structured Streaming jobs with checkpointed state.
* ``qpulse.plans``     - end-to-end jobs ``(spark, root) -> DataFrame`` over a folder
  of Parquet tables.
"""

__version__ = "0.1.0"
