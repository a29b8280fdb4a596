"""Reusable accounting transformations shared by reports and analyses."""
