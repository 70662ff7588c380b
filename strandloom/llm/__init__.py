"""Operators that prepare text corpora for training language models. Nothing else in strandloom depends on them."""
