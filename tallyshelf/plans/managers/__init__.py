"""Cross-domain reports for managers."""
