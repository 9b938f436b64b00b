"""Structured Streaming jobs over feeds that land as Parquet files.

Every job reads its landing folder with a declared schema, runs with an
``availableNow`` trigger (all files present, in several micro-batches) and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.  Results go to sinks that tolerate a replayed micro-batch: Spark's
exactly-once file sink, or ``foreachBatch`` writers whose output for a batch
is keyed by the batch id.
"""
