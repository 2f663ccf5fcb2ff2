"""Contact jobs that combine `(name, email)` and `(name, phone)` rows per person."""
