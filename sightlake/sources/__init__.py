"""Readers and writers for media directories, staging CSV, batches, the ledger and warehouse tables."""
