"""Readers for the two feeds, the landing folder and workbook contents."""
