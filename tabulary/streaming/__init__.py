"""Structured Streaming jobs that incrementally update the tables in a store.

Each job takes streaming DataFrames (see `sources.tables.load_stream`) and a `TableStore`, and
returns the started query. By default a query processes all available data and stops; with
`interval` it keeps running. Restarting on the same store resumes without data loss or duplicates.
"""
