"""Training-data operators: cleaning, deduplication, decontamination, tokenisation and scoring of text corpora."""
