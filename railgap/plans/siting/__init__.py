"""Site planning for underserved stops: coverage gaps, station sites, hubs and branch lines."""
