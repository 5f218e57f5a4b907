"""Jobs over the museum tables.

Each job has a core function over DataFrames (plus parameters) and a
``run_<job>(spark, base_dir)`` function that reads the tables it needs from
``base_dir`` and applies the core function with default parameters. Where a
job's result can be stated in SQL, the module carries that SQL as a constant;
the tests compare the two.
"""
