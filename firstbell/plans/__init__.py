"""Job entry points. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Jobs that write output also take an ``output_dir``. Reusing it overwrites the previous run's output or resumes
that run. If it is omitted, the job writes to a new subdirectory of ``spark.checkpoint.dir``.
"""
