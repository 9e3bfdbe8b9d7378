"""Text preprocessing for language model training: cleaning, scanning, deduplication, tokenization and packing."""
