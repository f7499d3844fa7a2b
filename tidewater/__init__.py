"""tidewater: Spark DataFrame and Structured Streaming jobs for text, records and nested data.

The package is a set of plain functions from DataFrames to DataFrames:

* ``tidewater.functions`` builds column expressions (tokenising, cleaning, ages, web domains).
* ``tidewater.operators`` combines them into relational steps (word counts, joins, rankings).
* ``tidewater.sources`` reads and writes text, CSV, JSON and Parquet.
* ``tidewater.streaming`` runs the same steps over files that keep arriving.
* ``tidewater.plans`` wires tables on disk to operators, one job per question.

Every job is declared with the DataFrame API so that Catalyst prunes, pushes down and plans
the shuffles; no job collects data to the driver.
"""

__version__ = "0.1.0"
