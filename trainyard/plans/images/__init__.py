"""Image preprocessing, classification and embedding visualization."""
