"""DataFrame transformations, grouped by domain.

Each domain has a ``queries`` module that binds its plans to an input directory, and a ``sql`` directory with
plain SQL reference implementations that the tests compare against.
"""
