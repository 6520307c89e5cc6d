"""streamscore: score events against a declarative contract and report on the results, on Spark.

The package harmonizes drifting yearly extracts, trains and evaluates regression
models with MLlib, validates JSON messages strictly while keeping every raw
message, scores valid events in batch or with Structured Streaming, loads a
star-schema warehouse and answers prediction-error, data-quality and lineage
queries. Every operator is a DataFrame-to-DataFrame function.
"""

from streamscore.contract import DEFAULT_CONTRACT, Contract

__all__ = ["Contract", "DEFAULT_CONTRACT"]
