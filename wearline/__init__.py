"""wearline: predictive-maintenance analytics for large asset fleets on Spark.

Per-asset sensor histories become rolling trend features, histogram summaries,
latest-state snapshots and remaining-useful-life classes; those tables are
prepared for learning, fed to Spark MLlib classifiers and scored against
asymmetric cost matrices.  Every step is a DataFrame transformation, so the
same code runs on a laptop session and on a large cluster.
"""

from wearline.profiles import DRIVES, TRUCKS, FleetProfile, get_profile

ASSET = "Asset_ID"
TIME = "time"

__all__ = ["ASSET", "TIME", "DRIVES", "TRUCKS", "FleetProfile", "get_profile"]
