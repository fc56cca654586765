"""labsift: Spark jobs over laboratory orders.

Reads free-text lab results, classifies and summarises them, groups ordered tests into
baskets by patient and order time, mines frequently co-ordered itemsets and derives
association rules with support, confidence, lift and conviction.
"""

__version__ = "0.1.0"
