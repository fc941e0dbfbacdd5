"""End-to-end jobs.

Each job takes a SparkSession and its input and output paths, and returns a DataFrame. `data_dir`
is a directory of input tables (see `sources.tables.load`). `output` is the path of a
`sources.store.TableStore`; if omitted, the job writes to a new subdirectory of the session's
shared checkpoint directory.
"""
