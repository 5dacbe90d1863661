"""Query plans: reports, loads, artist refreshes, exports and table jobs."""
