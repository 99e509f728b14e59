"""Incremental cleaning of payment files as they land."""

from paylens.streaming.ingest import start_incremental_clean

__all__ = ["start_incremental_clean"]
