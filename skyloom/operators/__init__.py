"""Reusable distributed operators, parameterised by column names."""
