"""DataFrame operators: trips, points of interest, zones, weather, master, graphs and statistics."""
