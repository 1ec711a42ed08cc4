"""DataFrame transformations.

Parameters named ``reports`` expect the output of ``fleetsite.operators.reports.annotate``.
"""
