"""End-to-end jobs, one module per feed.

Each module offers job functions that take DataFrames and output locations
(what a pipeline calls), and run functions ``name(spark, tables_dir)`` that
read the input tables from ``tables_dir``, run the job into a fresh folder
under the shared work folder, and return the result as a DataFrame.
"""
