"""An exact self-join of documents on the Jaccard similarity of their word shingles."""
