"""labourlake: Spark jobs that turn captured pages and documents of a public
registry of collective labour agreements into queryable tables.

The library works on data that has already been fetched. Listing pages are
parsed into instrument records, linked documents are matched and checksummed,
repeated collection runs are merged into one current archive, and crawl logs
are turned into progress and failure reports, in batch and streaming form.
Stored documents are read for their text, numbered clauses and wage floors,
compared for near duplicates and searched; the parties they name form a
network, and a classifier learns the instrument type from parties and text.
"""

__version__ = "0.1.0"
