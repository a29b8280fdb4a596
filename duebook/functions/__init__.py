"""Column expressions shared by all jobs. They use only built-in Spark functions."""
