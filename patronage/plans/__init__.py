"""Job entry points. Each takes a session and the extracts' base directory, and returns a DataFrame.

Jobs that write output also take `output_dir` and use a subdirectory named after the job. The
default is a new directory under `spark.checkpoint.dir`, so set `output_dir` to keep the output or
to resume an interrupted job. Jobs that model brand ratings derive them from the extracts, unless
`ratings_dir` points to the output of the `brand_ratings` job.

Each module has a `_sql` counterpart with a reference implementation in plain DuckDB SQL, which the
tests compare the jobs against.
"""
