"""Readers and writers for wallet data, score files and persisted state."""
