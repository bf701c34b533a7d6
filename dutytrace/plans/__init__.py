"""Jobs: the operators wired to source tables and stage tables.

Each public function takes ``(spark, source_dir)`` plus keyword parameters and
returns a DataFrame, so it can be scheduled on its own or called from a notebook.
"""
