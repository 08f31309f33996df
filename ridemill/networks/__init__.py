"""Graph analyses of trips between zones and between for-hire bases.

Trips are scanned once and aggregated into edges, and all iterations run on those edges.
"""
