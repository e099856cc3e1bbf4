"""The water point jobs.

Each takes a session and the folder of input tables, and returns its main result. Jobs that also
write take an ``output_dir``; without one they publish to a fresh folder under the cluster's shared
folder. A ``*_sql`` module beside each one states the same results in DuckDB SQL, as an independent
definition that the tests compare with.
"""
