"""Column-level helpers: Spark SQL expressions, feature names and tree scoring."""
