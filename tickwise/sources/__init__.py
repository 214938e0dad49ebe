"""Readers and writers: table folders, landed feed frames and topic records."""
