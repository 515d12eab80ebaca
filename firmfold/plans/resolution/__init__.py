"""Conflict resolution strategies other than fixed source priority."""
