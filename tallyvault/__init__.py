"""Ledger, node and storage-capacity analytics for a bank that links storage to balances."""

__version__ = "0.1.0"
