"""The jobs. Each takes a session and the folder holding the tables, plus parameters, and returns a DataFrame.

Jobs whose purpose is to produce a table write it (to ``out``, or to a new
folder under the session's checkpoint folder) and return the written table.
"""
