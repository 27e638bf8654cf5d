"""Detect payment scams in multilingual text messages with Apache Spark.

The package is layered; each layer depends only on those listed before it:

``functions``  column expressions: cleaning, language detection, red flags, sender rules, verdicts
``sources``    table schemas, readers and crash-safe table storage
``operators``  reusable DataFrame transformations
``model``      TF-IDF features and logistic regression: scoring, training, validation, explanation
``jobs``       batch jobs that read from and write to the given paths
``streaming``  Structured Streaming equivalents of the batch jobs
``plans``      named queries over a directory of tables
"""

__version__ = "0.2.0"
