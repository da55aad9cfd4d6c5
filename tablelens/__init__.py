"""tablelens: table profiling, data-quality checks and exploratory analysis as Spark jobs.

Every operator is a function from DataFrames to DataFrames. Rules are applied to
many tables at once: a table is identified by a ``dataset_id`` column, so a single
uploaded table and a catalogue of thousands of stored tables go through the same
plan.
"""

__version__ = "0.1.0"
