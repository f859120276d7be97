"""Tests of the corpus operators. Every text, URL and insult in them is made up for the tests."""
