"""Column expressions: text cleaning, similarity, conflict resolution, CSV and address parsing."""
