"""Ingest food orders from a source table into a data lake via a topic, and maintain the lake."""

__version__ = "0.1.0"
