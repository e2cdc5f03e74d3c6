"""Transform the nine raw exports into eight cleaned tables and report the changes."""
