"""Reports on supply, hosts, prices, weather, and how weather relates to ratings."""
