"""Transformations for the booking app export: stations with chargers and tariffs, accounts, orders and reservations."""
