"""Distributed execution strategies shared by the operators."""
