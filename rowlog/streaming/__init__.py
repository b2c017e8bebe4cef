"""Streaming operators: stream transformations and ``foreachBatch`` handlers."""
