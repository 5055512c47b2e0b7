"""Streaming jobs. Each takes streaming DataFrames and a store, and can be restarted from that store."""
