"""Text corpora: word and phrase frequencies, indexes and models."""
