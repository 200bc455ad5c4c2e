"""Readers and writers for the shot feed, the sales ledger and the team list."""

from faceoff.sources.sales import read_sales_csv, read_sales_table, sales_in
from faceoff.sources.shots import (
    DOCUMENTED_SHOT_COLUMNS,
    GAME_KEY,
    FeedSchemaError,
    ingest_shot_feed,
    read_full_feed,
    read_shot_feed,
    shots_in,
)
from faceoff.sources.tables import run_folder, shared_folder, table_path, write_and_reload, write_table
from faceoff.sources.teams import read_teams, teams_in

__all__ = [
    "DOCUMENTED_SHOT_COLUMNS",
    "GAME_KEY",
    "FeedSchemaError",
    "ingest_shot_feed",
    "read_full_feed",
    "read_sales_csv",
    "read_sales_table",
    "read_shot_feed",
    "read_teams",
    "run_folder",
    "sales_in",
    "shared_folder",
    "shots_in",
    "table_path",
    "teams_in",
    "write_and_reload",
    "write_table",
]
