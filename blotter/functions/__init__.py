"""Column expressions. All run inside Spark's JVM; none is a Python UDF."""

from blotter.functions import envelope, numbers, text, time

__all__ = ["envelope", "numbers", "text", "time"]
