"""Sources and sinks: Parquet tables, JSON-lines reviews, the TSV lexicon and
the keyed review table."""

from reviewsense.sources import fs
from reviewsense.sources.keyed_table import KeyedTable
from reviewsense.sources.lexicon_tsv import read_lexicon_tsv, write_lexicon_tsv
from reviewsense.sources.reviews_json import broken_review_lines, read_reviews_json, write_reviews_json
from reviewsense.sources.tables import read_table

__all__ = [
    "KeyedTable",
    "broken_review_lines",
    "fs",
    "read_lexicon_tsv",
    "read_reviews_json",
    "read_table",
    "write_lexicon_tsv",
    "write_reviews_json",
]
