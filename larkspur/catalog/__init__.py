"""Cleaning, ranking, and nutrient analysis and modelling for a crowd-sourced food catalogue."""
