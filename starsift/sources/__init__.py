"""Readers and writers for raw dumps, typed tables, stopwords, published outputs and scratch tables."""
