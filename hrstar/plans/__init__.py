"""Jobs: each reads the input tables of a data folder and returns a DataFrame.

Every public function here takes ``(spark, data_dir)``; the transforms stay
lazy unless the job's purpose is to write tables (loads, star schema,
history), in which case it writes them under the session's checkpoint folder
and returns what it wrote.
"""
