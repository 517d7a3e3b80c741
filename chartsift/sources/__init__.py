"""Readers: note tables, the lexicon, configuration tables and raw feeds."""
