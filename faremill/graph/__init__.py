"""Graph algorithms on the zone network. Trips are scanned once and aggregated by route."""
