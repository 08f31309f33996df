"""Reports on revenue, fares, demand and the for-hire services."""
