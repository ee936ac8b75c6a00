"""Marketplace reviews: recent complaints, scores, topics and a classifier for unrated reviews."""
