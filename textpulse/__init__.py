"""textpulse: trend, sound-alike and sentiment analytics for short texts on Spark.

The package is organised as plain ``DataFrame -> DataFrame`` building blocks:

* ``textpulse.functions`` - column expressions (cleaning, tokenising, Soundex keys,
  n-grams, split buckets) that stay inside the JVM.
* ``textpulse.sources`` - typed readers for the raw tables and the cleaning steps that
  turn them into posts, corpus examples, word lists and keywords.
* ``textpulse.operators`` - the analytics: hashtag trends over sliding windows,
  sound-alike grouping, lexicon sentiment, text features, Naive Bayes, forests,
  embeddings, evaluation metrics and bounded-memory sketches.
* ``textpulse.streaming`` - the same operators run as Structured Streaming jobs with
  watermarks, checkpoints and idempotent sinks.
* ``textpulse.plans`` - named end-to-end queries and jobs that read a folder of tables.
"""

__version__ = "0.1.0"
