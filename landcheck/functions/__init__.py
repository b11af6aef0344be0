"""Column expressions shared by the operators: CSV text handling and value parsing.

Everything here builds Spark ``Column`` objects from built-in functions, so the
work stays inside the JVM and runs wherever the rows are.
"""
