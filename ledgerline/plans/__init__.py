"""Jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame.

They load the tables they read, then call the operators. Jobs that write files
take their output locations as arguments.
"""
