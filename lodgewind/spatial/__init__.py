"""Spatial analysis of listings: grid aggregation, nearest neighbours and clustering."""
