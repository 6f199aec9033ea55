"""Naive pure-Python reference implementations of the library's rules, used to verify the Spark jobs."""
