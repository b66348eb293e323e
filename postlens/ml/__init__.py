"""Text encoding and classifier training, persistence, scoring and evaluation."""
