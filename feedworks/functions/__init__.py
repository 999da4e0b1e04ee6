"""Column functions: each takes and returns ``pyspark.sql.Column`` and runs inside the JVM
unless its docstring says otherwise."""
