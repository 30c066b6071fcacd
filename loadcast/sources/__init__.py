"""Readers and writers: feeds, registers, requests, stage tables and models."""
