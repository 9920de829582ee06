"""Traffic analyses, one package per subject.

In each package, ``jobs`` holds the entry points, which take a SparkSession and an input directory.
The other modules contain DataFrame transformations. ``sql`` provides plain SQL reference
implementations for the tests to compare against.
"""
