"""Structured Streaming jobs: continuous versions of the loads and reports.

Each job reads a table folder as a file stream, keeps its state in Spark's
checkpointed state store or in append-only per-batch landings, and writes from
``foreachBatch`` keyed by the batch id, so a restarted or replayed micro-batch
neither loses nor repeats rows.
"""
