"""Operators that tokenise texts and store the token ids for training."""
