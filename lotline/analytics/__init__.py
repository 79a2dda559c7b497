"""Price, market, lifecycle, point-in-time and geospatial reports built on the listing history."""
