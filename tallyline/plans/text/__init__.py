"""Text analytics: word counts, search, keyword and topic extraction, and word co-occurrence."""
