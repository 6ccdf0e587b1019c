"""Writers for the archive tables; each can be re-run without duplicating data."""
