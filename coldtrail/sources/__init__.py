"""Readers for topics, lookups, archives and backfill files."""
