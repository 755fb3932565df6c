"""Models trained on billing data, and integration with a caller-supplied language model."""
