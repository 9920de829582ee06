"""Operators that prepare a text corpus for training language models.

Each operator depends only on the DataFrame columns listed in its docstring. `jobs` applies the
operators to the tables in an input directory. The rest of the library does not depend on this
package.
"""
