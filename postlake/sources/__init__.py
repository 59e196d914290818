"""Readers for crawl dumps, post files, image stores, topics and the web."""
