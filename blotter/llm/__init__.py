"""Text corpus preprocessing for language-model training. Nothing else in Blotter depends on this package."""
