"""reelrank: offline recommendation analytics on Spark.

Every step of an offline collaborative-filtering workflow -- loading raw
rating lines, profiling them, encoding titles, sampling, k-core filtering,
train/test splitting, non-negative ALS, top-N recommendation and ranking
metrics -- is a function from DataFrames to DataFrames.  The heavy lifting
stays inside Spark: only scalars (counts, a chosen seed) and size-checked
item-factor chunks bound for a broadcast pass through the Python driver.

Subpackages
-----------
functions   Column expressions: text parsing, seeded hash draws, vector maths.
sources     Readers for rating landing lines and the other input tables.
operators   The DataFrame operators (profiling, encoding, sampling, k-core,
            splitting, factor models, top-k, metrics, landing hygiene).
plans       End-to-end jobs composed from the operators (presets, reports).
streaming   Structured Streaming versions of ingestion and change merging.
"""

__version__ = "0.1.0"
