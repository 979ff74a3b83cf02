"""Flight arrival delay prediction."""
