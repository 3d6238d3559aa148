"""Graph operators over DataFrames.

Edge tables have ``src`` and ``dst`` columns, and vertex tables have an ``id`` column. Unless
documented otherwise, each edge row is one undirected edge and a self-loop adds 2 to its vertex's
degree. Operators that take ``scope`` columns treat each distinct key as a separate graph and
process all the graphs in the same Spark jobs.
"""
