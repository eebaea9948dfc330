"""Readers and writers for the directories and tables that the jobs use."""
