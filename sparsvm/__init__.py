"""sparsvm: train and evaluate linear SVM topic classifiers on sparse term vectors with Spark.

The library reads raw sparse-vector and topic-relevance lines, labels and splits them,
runs sparse-vector algebra and per-coordinate statistics over whole tables, trains a
linear support vector machine by synchronous mini-batch SGD with a two-window early
stopping rule, scores weight snapshots, and analyses training runs from their run logs
and loss-event streams. Every operator is a DataFrame transformation built from Spark's
own SQL functions, joins, windows and aggregates.
"""

from sparsvm import config

__all__ = ["config"]
