"""End-to-end jobs built from the operators.

`text_jobs` and `requests` read text files and write to an output folder, `table_runs` does the same
from a DataFrame, and `runs` holds their shared code. The jobs in the other modules take
`(spark, data_dir)`, read the tables in `kentro.sources.tables` and return a DataFrame. Jobs that
write data also take `output`, which defaults to a new folder under `spark.checkpoint.dir`.

Each `<name>_sql` module holds independent DuckDB reference queries used to test `<name>`.
"""

# Default convergence tolerance: a fit stops once no centroid moves farther than this.
TOL = 0.01
