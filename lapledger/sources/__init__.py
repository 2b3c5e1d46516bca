"""Readers and writers for declared tables, landed feed files, lookups and the versioned store."""
