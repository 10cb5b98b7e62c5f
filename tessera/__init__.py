"""tessera: analytics jobs on Spark DataFrames.

Composable ``DataFrame -> DataFrame`` operators (``tessera.operators``), readers
and writers (``tessera.sources``), column-expression helpers
(``tessera.functions``), end-to-end jobs over named input tables
(``tessera.plans``) and Structured Streaming jobs (``tessera.streaming``).
"""

__version__ = "0.1.0"
