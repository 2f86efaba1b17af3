"""Generic DataFrame operators, independent of the event and sensor domains.

Each operator documents what bounds the number of rows per task, so that it scales even when one
hot key has a third of all rows.
"""
