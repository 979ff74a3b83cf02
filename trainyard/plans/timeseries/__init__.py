"""Time series jobs for stock prices, motion sensor recordings and service latencies."""
