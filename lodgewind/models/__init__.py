"""Statistical models of ratings, prices, delistings and weather patterns."""
