"""Runnable jobs: each takes a Spark session and a data folder and returns a DataFrame.

Jobs read the input tables of the folder, compose operators, write the
tables their step is responsible for below the shared folder of the
session, and return the result lazily where nothing needs writing.
"""
