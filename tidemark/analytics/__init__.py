"""Analyses built on the fact and dimension tables.

Each analysis has a DataFrame transformation, which also works on stored warehouse tables, and an entry point taking
``(spark, data_dir)`` that runs it on a directory of raw tables, or on the warehouse at ``location`` if given.
"""
