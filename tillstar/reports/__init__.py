"""Business reports over the warehouse: revenue concentration, segments, merchandising and operations."""
