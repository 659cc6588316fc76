"""Column -> Column building blocks. All are built-in Spark expressions except the literal decoder."""
