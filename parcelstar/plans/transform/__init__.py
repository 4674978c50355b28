"""Record cleaning and transformation into fact and dimension tables."""
