"""Input sources: stored tables, tables replayed as streams, JSON feeds and the sink's own logs."""
