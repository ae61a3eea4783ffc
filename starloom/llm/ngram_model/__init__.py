"""A trigram language model stored in memory-mapped Elias-Fano tries, for scoring text fluency."""
