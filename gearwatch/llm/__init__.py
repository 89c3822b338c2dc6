"""Jobs that prepare text corpora for language-model training: filtering, deduplication, mixing, tokens and search."""
