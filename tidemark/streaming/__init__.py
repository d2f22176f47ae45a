"""Structured Streaming jobs that incrementally update warehouse tables as files land.

Each run processes the available files and stops. Rerun with the same ``location`` to resume. Samples can be
backfilled months later, so the streams use no watermarks and never drop late data.
"""
