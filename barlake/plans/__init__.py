"""Runnable jobs over a folder of tables, one function per report or build step."""
