"""Readers: table files, CSV exports, JSON shard objects."""
