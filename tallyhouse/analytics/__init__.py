"""Exact reports on users, repositories, pull requests and rooms.

To avoid skew, window functions never run on the raw rows of a hot user, repository or room. Rows
are either pre-aggregated to one per period or distinct value, or hot keys use a separate plan.
"""
