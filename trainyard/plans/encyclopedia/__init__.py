"""Topic classification, text augmentation and word embeddings for an encyclopedia dump."""
