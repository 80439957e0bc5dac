"""Readers, line parsers, writers and state tables for incremental jobs."""
