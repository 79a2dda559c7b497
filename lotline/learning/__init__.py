"""Models trained on listing history: prices, quick sales, districts, segments and a price index."""
