"""Runnable jobs: each takes a session and a folder of captured tables and
returns a DataFrame. They are the named entry points of the library."""
