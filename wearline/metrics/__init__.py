"""Cost-sensitive evaluation of class predictions, computed in one pass.

Everything derives from the confusion counts per run (or split): accuracy,
per-class precision/recall/F1, macro and weighted F1 and the total cost under
an asymmetric cost matrix.  The pairs are reduced map-side to at most K x K
counts per run before anything else happens, so scoring a billion
predictions shuffles a few hundred rows.
"""

from wearline.metrics.evaluation import (
    classification_report, confusion_matrix, constant_predictions, pair_costs, prediction_pairs,
    run_summary,
)

__all__ = [
    "classification_report", "confusion_matrix", "constant_predictions", "pair_costs",
    "prediction_pairs", "run_summary",
]
