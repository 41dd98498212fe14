"""Column expressions that use only built-in Spark functions and run in the JVM.

``try_`` functions return null for malformed input; the matching ``parse_`` functions raise an
error instead. Both return null for null input.
"""
