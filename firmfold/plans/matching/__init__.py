"""Record matching when keys differ: similarity, fallback-key and one-to-one matching."""
