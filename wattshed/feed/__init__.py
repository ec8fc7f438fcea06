"""The operator's feed: stations, weather, sessions, occupancy snapshots and battery readings."""
