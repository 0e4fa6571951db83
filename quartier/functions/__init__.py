"""Column expressions: calendar, rounding, text and geometry helpers.

All are compositions of Spark built-in functions; none is a UDF.
"""
