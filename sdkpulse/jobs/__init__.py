"""Runnable jobs: each takes a SparkSession and the folder of input tables.

Every job reads the tables it needs from the folder, runs the library's
operators and returns the result as a lazy DataFrame; nothing is collected.
Dates that a job needs and is not given default to what the data says: the
archive's last log date for merges, the newest raw-log file date for "today".
"""
