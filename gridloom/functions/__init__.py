"""Spark SQL expression builders for use with `F.expr`, `selectExpr` and `where`."""
