"""Review sentiment analytics on Spark.

Labels reviews from their star ratings, counts polarity-lexicon words, keeps a
keyed review table, rebalances and weights classes, builds TF-IDF or Word2Vec
features, trains and tunes classifiers, reports metrics and scores new text.
Every step is a DataFrame transformation or a Spark ML stage, so the same code
runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
