"""Readers for document collections, JSON exports and request directories."""
