"""Learning: fitted preprocessing stages, pipelines, forests, cost-aware search."""
from wearline.learn.stages import CenteredRobustScaler, MedianImputer, ModeImputer, most_frequent

__all__ = [
    "CenteredRobustScaler", "MedianImputer", "ModeImputer",
     "most_frequent",
    
]
