"""Structured Streaming jobs over landed forecasts and disaster exports.

Every job records progress in a checkpoint folder and writes through ``foreachBatch`` sinks that
are idempotent per micro-batch, so a restart after a stop or a lost executor neither loses nor
duplicates rows.
"""
