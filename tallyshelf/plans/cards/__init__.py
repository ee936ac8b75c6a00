"""Moderation status, errors, stock and commissions of OZON product cards."""
