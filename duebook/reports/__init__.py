"""Aging reports and other views of the aging items."""
