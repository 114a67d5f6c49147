"""dockpulse: bike-share docking-station analytics on Spark.

The package loads repeated station polls into an append-only history,
flattens their key/value properties, rolls readings up into hourly
availability facts, keeps a current snapshot per station, checks data
quality and answers map, lookup and trend questions.  Everything is
expressed with the DataFrame, SQL and Structured Streaming APIs so that
Catalyst plans the work and executors do it.
"""

from dockpulse.session import prepare_session, shared_work_dir

__all__ = ["prepare_session", "shared_work_dir"]
