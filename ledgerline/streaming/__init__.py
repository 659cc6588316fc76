"""Structured Streaming jobs: curation, metrics, lineage edges and triage as files arrive.

Each job keeps its progress in a checkpoint location, so a stop and restart
neither skips nor repeats a file. `available_now=True` processes what has
arrived and stops; otherwise the query keeps running on its trigger.
"""
