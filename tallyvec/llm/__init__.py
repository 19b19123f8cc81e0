"""Training-data operators: duplicates, personal data, tokens, packing, mixing, extraction, languages."""
