"""Query plans: each public function builds a lazy DataFrame from input DataFrames.

Functions named after a report or check take input DataFrames and parameters.  Functions ending
in ``_from`` take ``(spark, folder)``, read the tables they need from ``folder`` and apply the
defaults, so every report can also be run by name over a folder of tables.
"""
