"""Readers for input tables, files and payloads, and writers for job outputs."""
