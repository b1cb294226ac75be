"""Structured Streaming jobs: feed ingest, hourly counts, id dedupe and scoring.

Every job keeps its progress in a checkpoint folder and writes through a sink that
tolerates replays (the file sink's commit log, or per-batch folders overwritten on
replay), so a stopped query restarts without losing or repeating output.
"""
