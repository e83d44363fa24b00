"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that also write files accept an `output_dir`. If it is omitted, they write to a new directory
under the cluster's shared directory, which exists for the lifetime of the application.

Each companion `<module>_sql` module computes the same results independently in DuckDB SQL.
"""
