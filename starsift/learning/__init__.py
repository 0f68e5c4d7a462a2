"""Models trained on the reviews, and adapters for pretrained models."""
