"""Learned models that complement, or serve as alternatives to, the neighbourhood recommender."""
