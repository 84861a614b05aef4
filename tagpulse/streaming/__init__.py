"""Structured Streaming versions of the ingest and the monthly statistics.

Dump lines arrive as files in a folder. Progress is recorded in a checkpoint
location, and each micro-batch writes its output into a partition named by its
batch id with dynamic partition overwrite, so a batch replayed after a failure
replaces its own output instead of adding a copy: a stop and restart at any
point loses no line and counts none twice.
"""
