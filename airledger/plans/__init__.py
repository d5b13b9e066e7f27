"""Jobs: each reads the source tables from a folder and returns a DataFrame.

Jobs that write tables (upserts, lists, cursors, reports) write under a fresh
folder inside the session's shared checkpoint folder unless given a path, and
return what they wrote as read back.
"""
