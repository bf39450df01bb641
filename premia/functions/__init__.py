"""Column expressions used by the reporting tables.

Every function here returns a ``Column`` built from Spark's built-in functions, so the
expressions stay inside whole-stage code generation; nothing calls back into Python.
"""
