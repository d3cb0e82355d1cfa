"""Analytical steps as DataFrame -> DataFrame functions."""
