"""Content ratings, checklists for designers, and cards that lack photos or video."""
