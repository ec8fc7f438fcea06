"""Jobs for a municipal open-data portal that publishes one JSON line per charging session."""
