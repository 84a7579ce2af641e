"""Structured Streaming jobs: ingest travel batch files as they land, and keep daily
flows and daily air quality current.

Progress is recorded in each query's checkpoint location; every micro-batch writes its
output in a way that can be repeated without changing the result, so a restart after a
stop neither loses nor repeats a file.
"""
