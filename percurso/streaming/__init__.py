"""Structured Streaming jobs: continuous ingest, cleaned trips and running totals.

Streams read landing folders of Parquet files in arrival order: rows of raw tables in batches
of bounded size, delivery files one by one. Sinks write through the
layer table store inside ``foreachBatch``; each commit carries the query name and batch
id, so a micro-batch replayed after a restart is recognised and not applied twice.
"""
