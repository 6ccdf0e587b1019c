"""Readers for captured tables, listing files and folder-per-instrument archives."""
