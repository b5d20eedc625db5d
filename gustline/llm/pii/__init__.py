"""PII detection and redaction using only Spark built-in functions.

Strict patterns with validation find definite matches. Loose patterns add candidates, which may overlap; boosted trees
score each on its format and context, and a calibrated threshold per PII kind filters them. The trees are compiled to
column expressions, so everything runs row by row, with no shuffle and no Python on the executors.
"""
