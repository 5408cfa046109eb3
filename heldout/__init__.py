"""Deleted-estimation trigram models on Spark.

The package turns a counted n-gram corpus (one ``ngram<TAB>unit<TAB>count``
line per record) into a trigram probability model using the two-way
held-out ("deleted") estimator, and writes it sorted by two-word context
with the most probable next word first.

Layout:

* ``functions`` - column expressions (line fields, tokens, folds, number text)
* ``operators`` - DataFrame -> DataFrame steps (parse, count, bucket, score, rank)
* ``sources``   - readers and writers (text, key/value record files, stage tables)
* ``plans``     - whole jobs composed from the operators
* ``streaming`` - Structured Streaming jobs over arriving lines
"""

from heldout.plans.train import TrainSettings, train_model

__all__ = ["TrainSettings", "train_model"]
