"""Readers and writers for the payment tables in their raw forms."""

from paylens.sources.tables import load_table, read_payments_raw, write_table

__all__ = ["load_table", "read_payments_raw", "write_table"]
