"""Business logic as DataFrame transformations, grouped by domain.

Each domain's ``queries`` module binds these transformations to the tables in a data directory, and
its ``sql`` directory contains equivalent reference SQL for the tests.
"""
