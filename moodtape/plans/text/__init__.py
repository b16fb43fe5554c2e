"""Cleaning, lemmatising and scoring the text of posts."""
