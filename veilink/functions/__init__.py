"""Column functions: phonetic codes, digests, decoy codes and CSV text."""
