"""Analyses implemented as DataFrame transformations.

``samples`` always has the columns ``robot_id``, ``timestamp``, ``x_coord`` and ``y_coord``. The
loaders guarantee no nulls, finite coordinates and at most one row per robot and tick.
"""
