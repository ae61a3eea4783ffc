"""Pack tokenised documents into as few fixed-length training sequences as possible."""
