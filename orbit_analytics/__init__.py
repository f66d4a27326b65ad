"""Satellite tracking-accuracy analytics on Spark.

The package turns landed element-set histories and catalogue pages into
tracking residuals (how far each element set's prediction lands from the
next one), joins them to physical attributes, profiles them and trains
models that predict them.  Every job is a ``DataFrame -> DataFrame``
function that composes with ``DataFrame.transform``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
