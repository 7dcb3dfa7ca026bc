"""Structured Streaming jobs: the zone consumer, live reports, file loaders.

Every job writes below a run folder: a checkpoint that records source
progress, and sinks whose micro-batch output is keyed by batch id, so a
replayed batch overwrites its own output instead of adding to it.
"""
