"""Spark SQL expression builders. Each returns a SQL string for use with `selectExpr`, `where` or `expr`."""
