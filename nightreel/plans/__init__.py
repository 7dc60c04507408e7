"""The study's business logic as DataFrame transformations, independent of storage paths."""
