"""The Spark SQL reports that ship with the package."""

from pathlib import Path

# The file: scheme keeps these paths local regardless of the cluster's default file system.
_FOLDER = f"file:{Path(__file__).resolve().parent.as_posix()}"

ITEM_USE_LOG = f"{_FOLDER}/item_use_log.sql"
ACTIVE_DAY_DISTRIBUTION = f"{_FOLDER}/active_day_distribution.sql"
MONTHLY_KPIS = f"{_FOLDER}/monthly_kpis.sql"
LIBRARY_FOLDER = f"{_FOLDER}/library"
