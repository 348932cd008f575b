"""cofactor: word and item embeddings learned from co-occurrence counts, on Spark.

The package loads and cleans sparse count tables, samples and weights them, fits
vectors and biases to the logarithms of the counts by weighted least squares with
adaptive gradient steps, and provides the distributed matrix operations that go
with that work. Every operator is a function from DataFrames to DataFrames, so
Catalyst plans the whole job.

Layout:

- ``functions``: column expressions (vector arithmetic, seeded hash randomness,
  count weights).
- ``sources``: readers, validators and quarantines for count shards, the shard
  log and the vocabulary.
- ``operators``: entries, model tables, snapshots, the objective, the optimizer,
  matrix operators, corpus counting and model diagnostics.
- ``plans``: whole jobs, each a function of ``(spark, tables_dir)``.
- ``streaming``: Structured Streaming ingestion jobs.
"""

__version__ = "0.1.0"
