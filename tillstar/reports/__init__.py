"""The tables behind the dashboards.

Every report takes a session and a source: a warehouse root, a landing folder, or a ``Star``. Pass
``star.where({...})`` to see any report under a selection.
"""
