"""Operators that clean, score, sample and pack text for language-model training."""
